"""Tables written to the cluster's shared folder, and small helpers used by several operators."""

from __future__ import annotations

import uuid

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


def written(df: DataFrame, label: str, rows_per_file: int = 0) -> DataFrame:
    """Write ``df`` to a new folder below ``spark.checkpoint.dir`` and read it back.

    Cuts lineage and freezes the rows; the folder is shared, so the loss of an
    executor costs nothing that was already written.  ``rows_per_file`` bounds
    the rows of a file, for rows that are large.
    """
    spark = df.sparkSession
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        raise ValueError("set spark.checkpoint.dir to a folder that all executors share")
    path = f"{root.rstrip('/')}/{label}-{uuid.uuid4().hex}"
    df.write.option("maxRecordsPerFile", rows_per_file).parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir}/{name}.parquet")


def fold(doc_id: Column) -> Column:
    """Fold 0, 1 or 2 of a document, from the CRC-32 of its id written as text."""
    return F.crc32(doc_id.cast("string").cast("binary")) % 3


def share(key: Column, fraction: float) -> Column:
    """True for about ``fraction`` of the keys, always the same ones, however the rows are partitioned."""
    return F.pmod(F.xxhash64(key, F.lit("share")), F.lit(1_000_000)) < int(fraction * 1_000_000)


def texts(column: pa.Array | pa.ChunkedArray) -> list[bytes]:
    """The UTF-8 bytes of a string column; null becomes empty."""
    return [x or b"" for x in column.cast(pa.binary()).to_pylist()]
