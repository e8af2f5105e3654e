"""Writing tables: Parquet snapshots and export to a relational database.

A merge never overwrites the table it reads: Spark would delete the input
files before the job that reads them has finished.  Every write goes to a new
snapshot folder, and readers follow the newest committed snapshot.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def write_snapshot(df: DataFrame, path: str, partitions: int | None = None) -> DataFrame:
    """Write ``df`` as a Parquet table at a new ``path`` and return it read back.

    Reading the written files back cuts the lineage: later steps start from
    the stored table rather than recomputing the plan that produced it.
    ``partitions`` optionally repartitions (by round-robin) before writing.
    """
    out = df.repartition(partitions) if partitions else df
    out.write.mode("errorifexists").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def export_to_database(
    tables: dict[str, DataFrame],
    url: str,
    properties: dict[str, str],
    keys: dict[str, list[str]] | None = None,
    mode: str = "overwrite",
) -> None:
    """Write each table to ``url`` over JDBC, in parallel from the executors.

    ``keys`` gives each table's primary key; after the rows are written the
    key is declared with ``ALTER TABLE ... ADD PRIMARY KEY`` so the database
    enforces it as the loader's own tables do.
    """
    for name, df in tables.items():
        df.write.mode(mode).option("batchsize", "10000").jdbc(url, name, properties=properties)
        if keys and name in keys:
            _execute(df.sparkSession, url, properties,
                     f"ALTER TABLE {name} ADD PRIMARY KEY ({', '.join(keys[name])})")


def _execute(spark: SparkSession, url: str, properties: dict[str, str], statement: str) -> None:
    """Run one DDL statement through the JVM's JDBC driver manager."""
    jvm = spark.sparkContext._jvm
    props = jvm.java.util.Properties()
    for k, v in properties.items():
        props.setProperty(k, v)
    conn = jvm.java.sql.DriverManager.getConnection(url, props)
    try:
        stmt = conn.createStatement()
        stmt.execute(statement)
        stmt.close()
    finally:
        conn.close()
