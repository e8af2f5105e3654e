"""Structured Streaming loads: keep the tables current as feed files arrive.

A feed stream delivers whole feed files, oldest first: a source file holds one
archive member or several that follow one another.  Each micro-batch goes through ``foreachBatch``:

1. keep the rows of the feed's members and stop for good at the first bad
   file, exactly as the batch loads gate;
2. merge the accepted rows into the table with the batch load's rule (latest
   version, or first arrival), touching only the buckets that change;
3. publish the table under the number of the micro-batch.

That makes the sink idempotent: a micro-batch replayed after a restart
finds its commit already there and does nothing, and the stream's own
checkpoint (under the cluster's shared folder) makes sure no file is skipped.
The gate's stop is part of the commit, so rows and stop are published
together and no restart can come between them.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from ballpark.plans.archive import FEED_LOADS, current_table, stage_accepted
from ballpark.sources.sinks import write_snapshot
from ballpark.sources.store import open_store, publish
from ballpark.sources.tables import feed_rows, keep_ids


def feed_stream(spark: SparkSession, source_dir: str, schema, files_per_batch: int = 10_000) -> DataFrame:
    """Stream feed rows from Parquet files arriving in ``source_dir``, oldest first.

    A micro-batch takes up to ``files_per_batch`` waiting files, judged and merged
    in file order, so a backlog of small files costs few commits.
    """
    return (
        spark.readStream.schema(schema)
        .option("maxFilesPerTrigger", files_per_batch)
        .parquet(source_dir)
    )


def check_listed(batch: DataFrame, feed_files: DataFrame) -> None:
    """Raise an error if ``feed_files`` lacks a file of the batch, so that its rows come again with the next start."""
    unlisted = batch.select("file_seq").distinct().join(feed_files, "file_seq", "left_anti").first()
    if unlisted is not None:
        raise ValueError(f"feed file {unlisted.file_seq} is not listed in feed_files")


def arrived_rows(spark: SparkSession, feed: str, batch: DataFrame, feed_files: DataFrame, root: str) -> DataFrame:
    """Rows of a micro-batch that belong to the feed; its many small files are opened once and stored together below ``root``."""
    stored = write_snapshot(batch, f"{root}/_arrived/{uuid.uuid4().hex[:12]}")
    check_listed(stored, feed_files)
    return feed_rows(stored, feed_files, feed)


def apply_feed_batch(
    spark: SparkSession,
    feed: str,
    batch: DataFrame,
    batch_id: int,
    feed_files: DataFrame,
    table_dir_root: str,
) -> None:
    """Gate one micro-batch of a feed and merge it into the feed's table.

    Raises an error if the batch has a file that ``feed_files`` does not list, so
    that its rows come again with the next start instead of getting lost.
    """
    spec = FEED_LOADS[feed]
    store = open_store(spark, f"{table_dir_root}/{spec.table}")
    if store.stopped or store.commit >= batch_id + 1:
        return  # a bad file ended the feed, or this micro-batch was committed before a restart
    rows = arrived_rows(spark, feed, batch, feed_files, table_dir_root)
    report = spec.report(feed_files.join(rows.select("file_seq").distinct(), "file_seq", "left_semi"), rows)
    statuses = report.select("file_seq", "status").collect()  # one row per file of the batch
    loaded = sorted(r.file_seq for r in statuses if r.status == "loaded")
    if loaded:
        store = stage_accepted(spark, spec, store, keep_ids(rows, "file_seq", loaded))
    stopped = any(r.status != "loaded" for r in statuses)
    # Published even if nothing was accepted, so that a replay of the micro-batch is recognised.
    publish(spark, store, batch_id + 1, loaded[-1] if loaded else store.last_file_seq, stopped)


def start_feed_ingest(
    spark: SparkSession,
    feed: str,
    stream: DataFrame,
    feed_files: DataFrame,
    table_dir_root: str,
    checkpoint_dir: str,
):
    """Start a streaming load of one feed into ``<table_dir_root>/<table>``."""

    def on_batch(batch: DataFrame, batch_id: int) -> None:
        apply_feed_batch(spark, feed, batch, batch_id, feed_files, table_dir_root)

    return (
        stream.writeStream.foreachBatch(on_batch)
        .option("checkpointLocation", checkpoint_dir)
        .trigger(availableNow=True)
        .start()
    )


def ingest_feed(
    spark: SparkSession,
    feed: str,
    source_dir: str,
    schema,
    feed_files: DataFrame,
    table_dir_root: str,
    checkpoint_dir: str,
) -> DataFrame:
    """Run a feed stream over every file available now and return the table."""
    query = start_feed_ingest(
        spark, feed, feed_stream(spark, source_dir, schema), feed_files, table_dir_root, checkpoint_dir
    )
    query.awaitTermination()
    spec = FEED_LOADS[feed]
    table = current_table(spark, table_dir_root, spec.table, spec.schema)
    return table if table is not None else spark.createDataFrame([], spec.schema)
