"""Tables kept in key buckets; those of one store are published together.

All tables below one folder share their first key column and are split by its
hash into the same number of buckets.  A commit stages the rows of the buckets
it touches in new folders, leaves all others as they are, and then publishes
one record that names the folders of every table.  Readers follow the newest
complete record, so they see all tables before a commit or all after it, and a
commit that fails a check, or is cut off, changes nothing.

One writer at a time: two commits at once would each build on the same record.

    <store>/_commits/snap-<n>-...   the records: one row per table, bucket and folder
    <store>/<table>/<token>/bucket=<k>/   rows of one bucket from one commit
"""

from __future__ import annotations

import uuid
from collections.abc import Iterable
from dataclasses import dataclass, replace

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from ballpark.sources import storage
from ballpark.sources.sinks import write_snapshot

_RECORD = "table string, bucket int, buckets int, path string"


@dataclass(frozen=True)
class Store:
    """The tables as of one record: the folders of each table and bucket.

    A record may also note the last feed file it includes, which is what a
    restarted load resumes from, and that a bad file has ended the feed.
    """

    root: str
    buckets: int
    commit: int = 0
    last_file_seq: int = -1
    stopped: bool = False
    folders: frozenset[tuple[str, int, str]] = frozenset()

    def bucket(self, key: str | Column) -> Column:
        return F.pmod(F.xxhash64(F.col(key).cast("long") if isinstance(key, str) else key), F.lit(self.buckets)).cast("int")


def open_store(spark: SparkSession, root: str, buckets: int = 32, upto: int | None = None) -> Store:
    """The store as last published, or as of commit ``upto``; a new one gets ``buckets`` buckets for good."""
    records = [r for r in storage.committed_snapshots(spark, f"{root}/_commits") if upto is None or r.batch <= upto]
    if not records:
        return Store(root, buckets)
    last = records[-1]
    rows = spark.read.schema(_RECORD).parquet(last.path).collect()
    named = frozenset((r["table"], r["bucket"], r["path"]) for r in rows if r["path"])
    return Store(root, rows[0]["buckets"], last.batch, last.last_file_seq, last.stopped, named)


def stored_rows(spark: SparkSession, store: Store, table: str, schema: StructType, buckets: Iterable[int] | None = None) -> DataFrame:
    """The table's rows, or those in the given buckets only: no other bucket's files are opened."""
    wanted = None if buckets is None else set(buckets)
    paths = sorted(path for name, bucket, path in store.folders if name == table and (wanted is None or bucket in wanted))
    return spark.read.schema(schema).parquet(*paths) if paths else spark.createDataFrame([], schema)


def touched_buckets(store: Store, rows: DataFrame, key: str | Column) -> list[int]:
    """Buckets that hold the keys of ``rows``; at most as many numbers as the store has buckets."""
    return sorted(r[0] for r in rows.select(store.bucket(key)).distinct().collect() if r[0] is not None)


def stage(store: Store, table: str, rows: DataFrame, key: str, replaced: Iterable[int] = ()) -> Store:
    """Write ``rows`` in buckets of their own; returns the store as it would be with them.

    The rows take the place of the ``replaced`` buckets and are added to all others.
    Nothing is visible to readers before :func:`publish`.
    """
    folder = f"{store.root}/{table}/{uuid.uuid4().hex[:12]}"
    # Small buckets share a task, large ones are split over several.
    rows.withColumn("bucket", store.bucket(key)).hint("rebalance", "bucket").write.partitionBy("bucket").parquet(folder)
    written = {(table, b, f"{folder}/bucket={b}") for b in storage.partition_values(rows.sparkSession, folder, "bucket")}
    gone = set(replaced)
    kept = {f for f in store.folders if f[0] != table or f[1] not in gone}
    return replace(store, folders=frozenset(kept | written))


def publish(spark: SparkSession, store: Store, commit: int | None = None, last_file_seq: int = -1, stopped: bool = False) -> Store:
    """Make the staged folders of all tables the current ones, in one step; the commit gets the next number unless one is given."""
    commit = store.commit + 1 if commit is None else commit
    named = sorted(store.folders) or [("", -1, "")]
    rows = pa.Table.from_pylist([{"table": t, "bucket": b, "buckets": store.buckets, "path": p} for t, b, p in named])
    record = spark.createDataFrame(rows, _RECORD).coalesce(1)
    write_snapshot(record, storage.snapshot_path(f"{store.root}/_commits", commit, last_file_seq, stopped))
    return replace(store, commit=commit, last_file_seq=last_file_seq, stopped=stopped)
