"""Reading the typed tables and the feed tables, and where jobs may write.

Tables live as ``<tables_dir>/<name>.parquet``.  Reads declare the schema so
that nothing is inferred and Catalyst can prune columns and push filters into
the Parquet scan.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ballpark.schemas import FEED_SUFFIXES, TABLE_SCHEMAS


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Scan one table with its declared schema (other tables: the file's own schema)."""
    reader = spark.read
    schema = TABLE_SCHEMAS.get(name)
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(table_path(tables_dir, name))


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared folder for checkpoints and written tables.

    Taken from ``spark.checkpoint.dir`` (or the context's checkpoint folder).
    Jobs never fall back to a machine-local folder: on a cluster such a folder
    is not visible to other executors and vanishes with its host.
    """
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if not configured:
        configured = spark.sparkContext.getCheckpointDir()
    if not configured:
        raise RuntimeError(
            "set spark.checkpoint.dir to a shared folder; jobs write their tables there"
        )
    return configured.rstrip("/")


def new_job_dir(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of a job, under the shared folder."""
    return f"{shared_dir(spark)}/ballpark/{job}-{uuid.uuid4().hex[:12]}"


def feed_of_member(member_name: str = "member_name"):
    """Feed name chosen by the member-name suffix (exact, case-sensitive), else NULL."""
    m = F.col(member_name)
    expr = None
    for feed, suffix in FEED_SUFFIXES.items():
        expr = (F.when(m.endswith(suffix), F.lit(feed)) if expr is None
                else expr.when(m.endswith(suffix), F.lit(feed)))
    return expr


def feed_member_listing(feed_files: DataFrame) -> DataFrame:
    """Archive members each loader reads, with their 1-based order inside the feed.

    A member belongs to a feed when its name ends with the feed's suffix;
    folders are ignored, so ``x/oldgames.csv`` is a games member while
    ``games.csv.bak`` is not.  The ordinal is a rank by ``file_seq`` within the
    feed; files are one row each, so this window is over file metadata only.
    """
    from pyspark.sql import Window

    members = feed_files.select(
        "file_seq", "archive", "member_name", feed_of_member().alias("feed")
    ).where(F.col("feed").isNotNull())
    return members.withColumn(
        "ordinal",
        F.row_number().over(Window.partitionBy("feed").orderBy("file_seq")).cast("bigint"),
    )


def members_of(feed_files: DataFrame, feed: str) -> DataFrame:
    """``file_seq`` of the members that the given feed's loader reads."""
    return feed_files.where(F.col("member_name").endswith(FEED_SUFFIXES[feed])).select(
        "file_seq"
    )


def feed_rows(feed_rows_df: DataFrame, feed_files: DataFrame, feed: str) -> DataFrame:
    """Feed rows that belong to members of the given feed (semi-join on ``file_seq``)."""
    return feed_rows_df.join(members_of(feed_files, feed), "file_seq", "left_semi")


# Members of each feed as SQL over ``feed_files`` (exact, case-sensitive suffixes).
MEMBER_FEED_SQL = """
SELECT file_seq, archive, member_name,
       CASE WHEN suffix(member_name, 'games.csv') THEN 'games'
            WHEN suffix(member_name, 'linescores.csv') THEN 'linescores'
            WHEN suffix(member_name, 'runners.csv') THEN 'runners' END AS feed
FROM feed_files
WHERE suffix(member_name, 'games.csv') OR suffix(member_name, 'linescores.csv')
   OR suffix(member_name, 'runners.csv')"""

FEED_MEMBER_LISTING_SQL = f"""
SELECT file_seq, archive, member_name, feed,
       CAST(row_number() OVER (PARTITION BY feed ORDER BY file_seq) AS BIGINT) AS ordinal
FROM ({MEMBER_FEED_SQL}) m
"""


def keep_ids(df: DataFrame, column: str, ids: list[int]) -> DataFrame:
    """Rows of ``df`` whose ``column`` is one of ``ids`` (a list held by the driver).

    The planner knows the list's size and picks the join by it.
    """
    spark = df.sparkSession
    id_df = spark.createDataFrame([(i,) for i in ids], f"{column} bigint")
    return df.join(id_df, column, "left_semi")
