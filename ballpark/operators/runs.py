"""Runs: maximal stretches of adjacent feed rows sharing a key, per file.

Row order inside a file carries meaning in the feeds, so run detection looks at
each row's predecessor in ``row_idx`` order within its ``file_seq``.  The
window is partitioned by file: a file is one archive member, which a single
task already parses whole, so this adds no new serial unit and scales with
the number of files.  Later per-run windows partition by ``(file_seq,
run_no)``, which the file partitioning already satisfies, so the whole chain
costs one shuffle.

For files too large for one task, ``block_rows`` numbers runs in two levels
instead: each block of ``block_rows`` consecutive row numbers is scanned on
its own, a summary per block (first and last key, runs started inside) is
combined in a window over the blocks of a file, and the block's offset is
added back.  The summary has one row per block, so no task ever holds a whole
file; the price is a second shuffle of the rows for the per-run windows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def file_order():
    """Rows of one file in file order."""
    return Window.partitionBy("file_seq").orderBy("row_idx")


def run_order(keys: Sequence[str] = ()):
    """Rows of one run in file order; ``keys``, equal within a run, say where its rows lie together."""
    return Window.partitionBy("file_seq", *keys, "run_no").orderBy("row_idx")


def _key_changed(keys: list[str]) -> Column:
    changed = F.lit(False)
    for k in keys:
        changed = changed | ~F.col(k).eqNullSafe(F.lag(k).over(file_order()))
    return changed


def with_run_start(df: DataFrame, keys: list[str], run_col: str = "run_no") -> DataFrame:
    """Add ``run_col``: the ``row_idx`` at which the row's run begins.

    It tells the runs of a file apart and orders them, as their numbers do, but
    needs only the rows of one key together, never those of a whole file: as
    ``row_idx`` counts the lines of a file without gaps, a run goes on exactly
    where the row before it has the same key.  Later windows over ``(file_seq,
    *keys, run_col)`` find their rows in place.
    """
    same_key = Window.partitionBy("file_seq", *keys).orderBy("row_idx")
    before = F.lag("row_idx").over(same_key)
    start = F.when(before.isNull() | (before < F.col("row_idx") - 1), F.col("row_idx"))
    upto = same_key.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return df.withColumn("_start", start).withColumn(run_col, F.max("_start").over(upto)).drop("_start")


def number_runs(
    df: DataFrame, keys: list[str], run_col: str = "run_no", block_rows: int | None = None
) -> DataFrame:
    """Add ``run_col``: the 1-based number of the row's run within its file.

    A run starts at the file's first row and wherever any key column's text
    differs from the previous row's (NULL equals NULL, no trimming).
    """
    if block_rows:
        return _number_runs_in_blocks(df, keys, run_col, block_rows)
    first = F.lag("row_idx").over(file_order()).isNull()
    start = (first | _key_changed(keys)).cast("bigint")
    return df.withColumn(
        run_col,
        F.sum(start).over(file_order().rowsBetween(Window.unboundedPreceding, Window.currentRow)),
    )


def _number_runs_in_blocks(df: DataFrame, keys: list[str], run_col: str, block_rows: int) -> DataFrame:
    block = Window.partitionBy("file_seq", "_block").orderBy("row_idx")
    changed = F.lit(False)
    for k in keys:
        changed = changed | ~F.col(k).eqNullSafe(F.lag(k).over(block))
    block_first = F.lag("row_idx").over(block).isNull()
    marked = df.withColumn("_block", F.floor(F.col("row_idx") / F.lit(block_rows))).select(
        "*",
        # The key as one comparable value; NULL fields are left out, so NULL and '' differ.
        F.to_json(F.struct(*keys)).alias("_key"),
        block_first.alias("_block_first"),
        (~block_first & changed).cast("bigint").alias("_inner_start"),
    )
    blocks = Window.partitionBy("file_seq").orderBy("_block")
    summary = (
        marked.groupBy("file_seq", "_block")
        .agg(
            F.min_by("_key", "row_idx").alias("_first_key"),
            F.max_by("_key", "row_idx").alias("_last_key"),
            F.sum("_inner_start").alias("_inner"),
        )
        .withColumn("_prev_last", F.lag("_last_key").over(blocks))
        .withColumn(
            "_first_start",
            (F.col("_prev_last").isNull() | (F.col("_first_key") != F.col("_prev_last"))).cast("bigint"),
        )
        .withColumn(
            "_offset",
            F.coalesce(
                F.sum(F.col("_inner") + F.col("_first_start")).over(
                    blocks.rowsBetween(Window.unboundedPreceding, -1)
                ),
                F.lit(0),
            ),
        )
        .select("file_seq", "_block", "_first_start", "_offset")
    )
    start = F.when(F.col("_block_first"), F.col("_first_start")).otherwise(F.col("_inner_start"))
    # A merge join leaves the rows where the windows put them.  A size estimated from
    # compressed files could have all rows broadcast.
    numbered = marked.hint("merge").join(summary, ["file_seq", "_block"]).withColumn(
        run_col,
        (F.col("_offset") + F.sum(start).over(block.rowsBetween(Window.unboundedPreceding, Window.currentRow)))
        .cast("bigint"),
    )
    return numbered.drop("_block", "_key", "_block_first", "_inner_start", "_first_start", "_offset")


def with_previous_row(df: DataFrame, columns: list[str], block_rows: int = 1_000_000) -> DataFrame:
    """Add ``previous_row``: a struct of ``columns`` of the row before in the same file, NULL at its first row.

    Windows hold ``block_rows`` row numbers each, so no task sorts a whole
    file; the first row of a block looks up the last row of the block before.
    """
    here = F.struct(*columns)
    rows = df.withColumn("_block", F.floor(F.col("row_idx") / F.lit(block_rows)))
    last = rows.groupBy("file_seq", "_block").agg(F.max_by(here, "row_idx").alias("_last"))
    blocks = Window.partitionBy("file_seq").orderBy("_block")
    last = last.select("file_seq", "_block", F.lag("_last").over(blocks).alias("_block_before"))
    block = Window.partitionBy("file_seq", "_block").orderBy("row_idx")
    return (
        rows.withColumn("_row_before", F.lag(here).over(block))
        .hint("merge")
        .join(last, ["file_seq", "_block"], "left")
        .select(*df.columns, F.coalesce("_row_before", "_block_before").alias("previous_row"))
    )


def feed_runs(runner_feed: DataFrame, block_rows: int | None = None) -> DataFrame:
    """Run number, position in run and run length for every runner feed row."""
    keys = ["gamePk", "atBatIndex", "playIndex", "runnerid"]
    runs = number_runs(runner_feed.select("file_seq", "row_idx", *keys), keys, block_rows=block_rows)
    return runs.select(
        "file_seq",
        "row_idx",
        "run_no",
        F.row_number().over(run_order()).cast("bigint").alias("seq"),
        F.count(F.lit(1)).over(Window.partitionBy("file_seq", "run_no")).alias("run_len"),
    )


FEED_RUNS_SQL = """
WITH s AS (
  SELECT file_seq, row_idx,
         CASE WHEN lag(row_idx) OVER w IS NULL
                OR gamePk IS DISTINCT FROM lag(gamePk) OVER w
                OR atBatIndex IS DISTINCT FROM lag(atBatIndex) OVER w
                OR playIndex IS DISTINCT FROM lag(playIndex) OVER w
                OR runnerid IS DISTINCT FROM lag(runnerid) OVER w THEN 1 ELSE 0 END AS st
  FROM runner_feed WINDOW w AS (PARTITION BY file_seq ORDER BY row_idx)),
r AS (SELECT file_seq, row_idx,
             sum(st) OVER (PARTITION BY file_seq ORDER BY row_idx ROWS UNBOUNDED PRECEDING) AS run_no
      FROM s)
SELECT file_seq, row_idx, CAST(run_no AS BIGINT) AS run_no,
       CAST(row_number() OVER (PARTITION BY file_seq, run_no ORDER BY row_idx) AS BIGINT) AS seq,
       CAST(count(*) OVER (PARTITION BY file_seq, run_no) AS BIGINT) AS run_len
FROM r
"""
