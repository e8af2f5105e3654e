"""Live standings over a stream of game versions, with retraction.

Each micro-batch upserts its game versions (see :mod:`ballpark.streaming.ingest`)
and then adjusts the standings by the difference it made: for every game the
batch touched, the old winning version's result is withdrawn (-1) and the new
one counted (+1).  Only the batch's own games are compared, so the work per
batch grows with the batch, not with the table; the standings table itself is
one row per (game type, team).  The difference is taken between the game
table as of this micro-batch and as of the one before, in the buckets that
changed, so a restart between the two writes repeats it exactly.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ballpark.functions.parsing import parse_int
from ballpark.plans.teams import team_sides
from ballpark.schemas import GAME_SCHEMA
from ballpark.sources import storage
from ballpark.sources.sinks import write_snapshot
from ballpark.sources.store import open_store, stored_rows
from ballpark.streaming.ingest import apply_feed_batch, feed_stream

STANDINGS_SCHEMA = "gametype string, teamid int, games long, wins long, losses long, ties long"


def _results(games: DataFrame, sign: int) -> DataFrame:
    s = team_sides(games, ["gametype"])
    return s.select(
        "gametype", "teamid",
        F.lit(sign).cast("long").alias("games"),
        (F.when(F.col("runs_for") > F.col("runs_against"), sign).otherwise(0)).cast("long").alias("wins"),
        (F.when(F.col("runs_for") < F.col("runs_against"), sign).otherwise(0)).cast("long").alias("losses"),
        (F.when(F.col("runs_for") == F.col("runs_against"), sign).otherwise(0)).cast("long").alias("ties"),
    )


def _latest(spark: SparkSession, table_dir: str, schema) -> DataFrame:
    snap = storage.latest_snapshot(spark, table_dir)
    return spark.read.schema(schema).parquet(snap.path) if snap else spark.createDataFrame([], schema)


def apply_standings_batch(
    spark: SparkSession, batch: DataFrame, batch_id: int, feed_files: DataFrame, root: str
) -> None:
    standings_dir = f"{root}/standings"
    done = storage.latest_snapshot(spark, standings_dir)
    if done is not None and done.batch >= batch_id + 1:
        return
    apply_feed_batch(spark, "games", batch, batch_id, feed_files, root)
    after = open_store(spark, f"{root}/game", upto=batch_id + 1)
    before = open_store(spark, f"{root}/game", upto=batch_id)
    standings = _latest(spark, standings_dir, STANDINGS_SCHEMA)
    changed = {bucket for _, bucket, _ in after.folders ^ before.folders}
    if changed:  # none once a bad file has ended the feed
        keys = batch.select(parse_int("gamepk", wide=True).alias("gamepk")).where(
            F.col("gamepk").isNotNull()
        ).distinct()
        new, old = (
            stored_rows(spark, store, "game", GAME_SCHEMA, changed).join(keys, "gamepk", "left_semi") for store in (after, before)
        )
        delta = _results(new, 1).unionByName(_results(old, -1))
        standings = (
            standings.unionByName(delta)
            .groupBy("gametype", "teamid")
            .agg(*[F.sum(c).cast("long").alias(c) for c in ("games", "wins", "losses", "ties")])
            .where(F.col("games") != 0)
        )
    write_snapshot(standings, storage.snapshot_path(standings_dir, batch_id + 1, -1))


def live_standings(
    spark: SparkSession, source_dir: str, schema, feed_files: DataFrame, root: str, checkpoint_dir: str
) -> DataFrame:
    """Run the game stream over every available file and return the standings."""

    def on_batch(batch: DataFrame, batch_id: int) -> None:
        apply_standings_batch(spark, batch, batch_id, feed_files, root)

    query = (
        feed_stream(spark, source_dir, schema)
        .writeStream.foreachBatch(on_batch)
        .option("checkpointLocation", checkpoint_dir)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    standings = _latest(spark, f"{root}/standings", STANDINGS_SCHEMA)
    decided = F.col("wins") + F.col("losses")
    return standings.select(
        "gametype", "teamid", "games", "wins", "losses", "ties",
        F.when(decided > 0, F.col("wins") / decided).cast("double").alias("win_pct"),
    )


def arrival_counts(stream: DataFrame) -> DataFrame:
    """Files and feed rows per arrival day and feed, from a stream of member records.

    Tumbling one-day windows on ``received_at``.  No watermark is set, so no
    record is ever dropped as late; the state is one row per (day, feed).
    """
    return stream.groupBy(F.window("received_at", "1 day").alias("w"), "feed").agg(
        F.count(F.lit(1)).alias("files"), F.sum("row_count").cast("long").alias("row_count")
    ).select(F.col("w.start").alias("window_start"), "feed", "files", "row_count")


def member_row_counts(feed_files: DataFrame, feed_tables: dict[str, DataFrame]) -> DataFrame:
    """Feed members with their arrival time, feed name and number of feed rows."""
    from ballpark.sources.tables import feed_member_listing

    counts = None
    for feed, df in feed_tables.items():
        c = df.groupBy("file_seq").agg(F.count(F.lit(1)).alias("row_count")).withColumn("feed", F.lit(feed))
        counts = c if counts is None else counts.unionByName(c)
    members = feed_member_listing(feed_files).join(
        feed_files.select("file_seq", "received_at"), "file_seq"
    )
    return members.join(counts, ["file_seq", "feed"], "left").select(
        "file_seq", "feed", "received_at", F.coalesce("row_count", F.lit(0)).cast("long").alias("row_count")
    )


def run_arrival_counts(
    spark: SparkSession, source_dir: str, schema, root: str, checkpoint_dir: str
) -> DataFrame:
    """Stream member records from ``source_dir`` and keep the per-day counts as a table."""
    stream = feed_stream(spark, source_dir, schema)
    out_dir = f"{root}/arrival_counts"

    def on_batch(batch: DataFrame, batch_id: int) -> None:
        done = storage.latest_snapshot(spark, out_dir)
        if done is None or done.batch < batch_id + 1:
            write_snapshot(batch, storage.snapshot_path(out_dir, batch_id + 1, -1))

    query = (
        arrival_counts(stream).writeStream.outputMode("complete").foreachBatch(on_batch)
        .option("checkpointLocation", checkpoint_dir)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    snap = storage.latest_snapshot(spark, out_dir)
    result_schema = "window_start timestamp_ntz, feed string, files long, row_count long"
    return spark.read.schema(result_schema).parquet(snap.path) if snap else spark.createDataFrame([], result_schema)
