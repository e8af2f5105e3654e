"""A stream of changes to the game table: new games, and old results withdrawn for new ones.

Two streams run one after the other, each with its own checkpoint:

1. Arriving games files are judged as the loads judge them; each accepted file
   leaves one row per game with its first and its latest version.  The first
   bad file ends the feed.
2. A state per game holds the row that the table has now.  Each file's versions
   meet it in order, and what changes it goes out as one row.

The state costs what a batch changes, never the whole table, and Spark's file
sink commits each batch once, so a restart neither repeats nor skips a change.
Rows that a cut-off attempt of the first stream left behind are copies of rows
that come again; they meet a state that holds them already and change nothing.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from ballpark.operators import quality
from ballpark.plans.loads import typed_game_rows
from ballpark.sources import storage
from ballpark.sources.sinks import write_snapshot
from ballpark.streaming.ingest import arrived_rows, feed_stream

#: Dates travel as text of fixed width, which sorts like the dates and knows no time zone.
_DATE = "yyyy-MM-dd HH:mm:ss.SSSSSS"
_VERSION = "gamedate string, away int, home int"
_VERSIONS = f"gamepk long, file_seq long, opening struct<{_VERSION}>, newest struct<{_VERSION}>"
_CHANGES = f"gamepk long, file_seq long, old struct<{_VERSION}>, new struct<{_VERSION}>"


def file_versions(accepted: DataFrame) -> DataFrame:
    """Per game and file, its first version and its latest one (the earlier row among equals; NULL if none has a date)."""
    rows = typed_game_rows(accepted)
    version = F.struct(F.date_format("gamedate", _DATE).alias("gamedate"), F.col("awayteamscore").alias("away"), F.col("hometeamscore").alias("home"))
    rank = F.when(F.col("gamedate").isNotNull(), F.struct("gamedate", -F.col("row_idx")))
    return rows.groupBy("gamepk", "file_seq").agg(F.min_by(version, "row_idx").alias("opening"), F.max_by(version, rank).alias("newest"))


def accept_versions(spark: SparkSession, batch: DataFrame, batch_id: int, feed_files: DataFrame, versions_dir: str) -> None:
    """Judge the games files of one micro-batch and store the versions of the accepted ones."""
    done = storage.latest_snapshot(spark, versions_dir)
    if done is not None and (done.stopped or done.batch >= batch_id + 1):
        return
    rows = arrived_rows(spark, "games", batch, feed_files, versions_dir)
    listed = feed_files.join(rows.select("file_seq").distinct(), "file_seq", "left_semi")
    report = quality.games_report(listed, rows)
    stopped = report.where("status != 'loaded'").first() is not None
    accepted = quality.loaded_rows(rows, report, "games")
    write_snapshot(file_versions(accepted), storage.snapshot_path(versions_dir, batch_id + 1, -1, stopped))


def _next_rows(key: tuple, batches: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
    """The changes that a game's files make, in file order, to the row the table has."""
    now = state.get if state.exists else None
    changes = []
    versions = sorted(((v.file_seq, v.opening, v.newest) for b in batches for v in b.itertuples()), key=lambda v: v[0])
    for file_seq, opening, newest in versions:
        first, latest = (None if v is None else tuple(v[c] for c in ("gamedate", "away", "home")) for v in (opening, newest))
        if now is None:
            # A first row without a date stays for good.
            new = first if first[0] is None else latest
        elif now[0] is None or latest is None or latest[0] <= now[0]:
            continue
        else:
            new = latest
        changes.append((key[0], file_seq, now, new))
        now = new
    if changes:
        state.update(now)
    as_dict = lambda v: None if v is None else dict(zip(("gamedate", "away", "home"), v))
    yield pd.DataFrame([(k, f, as_dict(old), as_dict(new)) for k, f, old, new in changes], columns=["gamepk", "file_seq", "old", "new"])


def _as_columns(changes: DataFrame) -> DataFrame:
    values = [
        column
        for side in ("old", "new")
        for column in (
            F.to_timestamp_ntz(f"{side}.gamedate", F.lit(_DATE)).alias(f"{side}_gamedate"),
            F.col(f"{side}.away").alias(f"{side}_awayteamscore"),
            F.col(f"{side}.home").alias(f"{side}_hometeamscore"),
        )
    ]
    return changes.select("file_seq", "gamepk", F.when(F.col("old").isNull(), "added").otherwise("replaced").alias("change"), *values)


def game_changes(spark: SparkSession, source_dir: str, schema, feed_files: DataFrame, root: str) -> DataFrame:
    """Run both streams over every file available now, going on where the last run stopped; returns all changes so far."""
    versions_dir, changes_dir = f"{root}/versions", f"{root}/changes"

    def accept(batch: DataFrame, batch_id: int) -> None:
        accept_versions(spark, batch, batch_id, feed_files, versions_dir)

    arrivals = feed_stream(spark, source_dir, schema)
    arrivals.writeStream.foreachBatch(accept).option("checkpointLocation", f"{root}/arrivals-checkpoint").trigger(availableNow=True).start().awaitTermination()
    if not storage.committed_snapshots(spark, versions_dir):
        return _as_columns(spark.createDataFrame([], _CHANGES))
    versions = spark.readStream.schema(_VERSIONS).parquet(f"{versions_dir}/snap-*")
    changes = versions.groupBy("gamepk").applyInPandasWithState(_next_rows, _CHANGES, _VERSION, "append", GroupStateTimeout.NoTimeout)
    sink = changes.writeStream.format("parquet").option("path", changes_dir).option("checkpointLocation", f"{root}/changes-checkpoint")
    sink.trigger(availableNow=True).start().awaitTermination()
    return _as_columns(spark.read.schema(_CHANGES).parquet(changes_dir))
