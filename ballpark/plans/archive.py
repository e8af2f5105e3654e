"""Loading whole archives into stored tables, resumably.

``load_archive`` gates each feed on its own, then applies the accepted files
of each feed in ``file_seq`` order, in commits of at most ``files_per_commit``
files.  Every commit merges its files into the table as committed so far and notes
the last file it includes.  Tables are kept in buckets of games: a commit of games
rewrites only the buckets in which a game is new or replaced, and the append-only
linescore and runner_play tables gain only their new rows.  A
restarted load continues after the last committed file
of each feed, so no file is applied twice or lost.  This is exact because
every merge is order-respecting: the stored table counts as the earliest
arrival, game versions compete by date as in one run, linescore scores are
computed inside each file and runs are folded inside each file.
"""

from __future__ import annotations

from dataclasses import dataclass
from typing import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ballpark.functions.parsing import parse_int
from ballpark.operators import quality
from ballpark.plans import loads
from ballpark.schemas import GAME_KEY, GAME_SCHEMA, LINESCORE_KEY, LINESCORE_SCHEMA, RUNNER_PLAY_KEY, RUNNER_PLAY_SCHEMA
from ballpark.sources import storage
from ballpark.sources.sinks import write_snapshot
from ballpark.sources.store import Store, open_store, publish, stage, stored_rows, touched_buckets
from ballpark.sources.tables import feed_rows, keep_ids


@dataclass(frozen=True)
class FeedLoad:
    """How one feed loads: its table, checks and merge rule.

    ``append_only`` tables never change a stored row, so each commit stores only its new rows.
    """

    feed: str
    table: str
    keys: list[str]
    schema: object
    report: Callable[..., DataFrame]
    merge: Callable[..., DataFrame]
    append_only: bool


FEED_LOADS = {
    "games": FeedLoad("games", "game", GAME_KEY, GAME_SCHEMA, quality.games_report, loads.merge_games, False),
    "linescores": FeedLoad(
        "linescores", "linescore", LINESCORE_KEY, LINESCORE_SCHEMA, quality.linescores_report, loads.merge_linescores, True
    ),
    "runners": FeedLoad(
        "runners", "runner_play", RUNNER_PLAY_KEY, RUNNER_PLAY_SCHEMA, quality.runners_report, loads.merge_runner_plays, True
    ),
}


# Runs of a file are numbered in blocks of this many rows, so that no task holds a
# whole file (see ballpark.operators.runs).
BLOCK_ROWS = 1_000_000


def _stage_games(spark: SparkSession, spec: FeedLoad, store: Store, accepted: DataFrame) -> Store:
    """Rewrite the buckets in which a game is new or replaced; versions that lose to the stored row touch none."""
    known = stored_rows(spark, store, spec.table, spec.schema).select("gamepk", F.col("gamedate").alias("known_date"), F.lit(True).alias("known"))
    rows = accepted.withColumn("key", parse_int("gamepk", wide=True))
    dates = loads.typed_game_rows(accepted).select("gamepk", "gamedate").groupBy("gamepk").agg(F.max("gamedate").alias("gamedate"))
    changed = dates.join(known, "gamepk", "left").where("known IS NULL OR gamedate > known_date")
    touched = touched_buckets(store, changed, "gamepk")
    if not touched:
        return store
    current = stored_rows(spark, store, spec.table, spec.schema, touched)
    merged = spec.merge(current, rows.where(store.bucket("key").isin(touched)).drop("key"))
    return stage(store, spec.table, merged, "gamepk", replaced=touched)


def _stage_new_rows(spark: SparkSession, spec: FeedLoad, store: Store, accepted: DataFrame) -> Store:
    """Add the rows whose key the table lacks; only buckets of the games in ``accepted`` are read."""
    key = next(c for c in accepted.columns if c.lower() == spec.keys[0])
    touched = touched_buckets(store, accepted, parse_int(key, wide=True))
    current = stored_rows(spark, store, spec.table, spec.schema, touched)
    return stage(store, spec.table, spec.merge(current, accepted, only_new=True), "gamepk")


def stage_accepted(spark: SparkSession, spec: FeedLoad, store: Store, accepted: DataFrame) -> Store:
    """Merge accepted feed rows into a stored table; readers see nothing of it before the store is published."""
    if not any(table == spec.table for table, *_ in store.folders):
        return stage(store, spec.table, spec.merge(None, accepted), "gamepk")
    return (_stage_new_rows if spec.append_only else _stage_games)(spark, spec, store, accepted)


class CommitBudget:
    """How many more commits this run may make (None: no limit)."""

    def __init__(self, max_commits: int | None):
        self.left = max_commits

    def spent(self) -> bool:
        return self.left is not None and self.left <= 0

    def take(self) -> None:
        if self.left is not None:
            self.left -= 1


def current_table(spark: SparkSession, out_dir: str, table: str, schema) -> DataFrame | None:
    """The table as last committed; None before the first commit."""
    store = open_store(spark, f"{out_dir}/{table}")
    return stored_rows(spark, store, table, schema) if store.commit else None


def load_feed(
    spark: SparkSession,
    feed: str,
    feed_files: DataFrame,
    feed_table: DataFrame,
    out_dir: str,
    files_per_commit: int | None = None,
    skip_bad: bool = False,
    budget: CommitBudget | None = None,
    stored: DataFrame | None = None,
) -> DataFrame:
    """Load one feed's accepted files into ``<out_dir>/<table>``; return the file report.

    ``stored`` seeds the table with an existing one (its rows count as the
    earliest arrivals); without it the first commit starts from an empty table.
    The file list handed to each commit holds at most ``files_per_commit``
    file ids (all accepted file ids when unset), never rows.
    """
    spec = FEED_LOADS[feed]
    budget = budget or CommitBudget(None)
    rows = feed_rows(feed_table, feed_files, feed)
    # The report is one row per file; writing it once keeps the checks from
    # running again for every use of it, and leaves a record of the decision.
    report = write_snapshot(
        spec.report(feed_files, rows, skip_bad),
        storage.snapshot_path(f"{out_dir}/_reports/{feed}", 0, -1),
    )
    store = open_store(spark, f"{out_dir}/{spec.table}")
    todo = report.where((F.col("status") == "loaded") & (F.col("file_seq") > (store.last_file_seq if store.commit else -(2**63))))
    # One row per accepted file: the list of file ids, never feed rows.
    files = [r.file_seq for r in todo.select("file_seq").orderBy("file_seq").collect()]
    if not store.commit and not files and not budget.spent():
        # Nothing accepted: the table is the stored one (or empty) as it stands.
        publish(spark, store if stored is None else stage(store, spec.table, stored.select(*spec.schema.fieldNames()), "gamepk"))
        budget.take()
    step = files_per_commit or len(files) or 1
    for i in range(0, len(files), step):
        if budget.spent():
            break
        chunk = files[i:i + step]
        # The range filter reaches the Parquet scan; the semi-join keeps exactly the chunk.
        chunk_rows = keep_ids(rows.where(F.col("file_seq").between(chunk[0], chunk[-1])), "file_seq", chunk)
        if stored is not None and not store.commit:
            # The first commit seeds the table with the stored rows, whole.
            store = stage(store, spec.table, spec.merge(stored, chunk_rows), "gamepk")
        else:
            store = stage_accepted(spark, spec, store, chunk_rows)
        store = publish(spark, store, last_file_seq=chunk[-1])
        budget.take()
    return report


def load_archive(
    spark: SparkSession,
    feed_files: DataFrame,
    game_feed: DataFrame,
    linescore_feed: DataFrame,
    runner_feed: DataFrame,
    out_dir: str,
    files_per_commit: int | None = None,
    max_commits: int | None = None,
) -> DataFrame:
    """Load all three feeds into ``out_dir``, each gated on its own; return the file report.

    ``max_commits`` bounds the work of one run; calling again with the same
    ``out_dir`` resumes where the previous run stopped.
    """
    feeds = (("games", game_feed), ("linescores", linescore_feed), ("runners", runner_feed))
    if max_commits is None:
        # The feeds are independent, so their jobs are submitted side by side
        # and share the cluster; a bounded run keeps the feeds in order.
        from concurrent.futures import ThreadPoolExecutor

        with ThreadPoolExecutor(max_workers=len(feeds)) as pool:
            futures = [
                pool.submit(load_feed, spark, feed, feed_files, table, out_dir, files_per_commit)
                for feed, table in feeds
            ]
            reports = [f.result() for f in futures]
    else:
        budget = CommitBudget(max_commits)
        reports = [
            load_feed(spark, feed, feed_files, table, out_dir, files_per_commit, budget=budget)
            for feed, table in feeds
        ]
    return reports[0].unionByName(reports[1]).unionByName(reports[2])


def loaded_tables(spark: SparkSession, out_dir: str) -> dict[str, DataFrame]:
    """Each table written under ``out_dir``, as last committed."""
    return {
        spec.table: current_table(spark, out_dir, spec.table, spec.schema)
        for spec in FEED_LOADS.values()
    }
