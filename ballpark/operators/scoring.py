"""Running score before each half-inning, from linescores feed rows.

Within a file, adjacent rows with the same ``gamePk`` text form a game run
that starts at 0-0.  Each side's score before a row is the sum of its earlier
rows' runs in the run, so the whole computation is two running sums over the
rows of a run.  Only the rows of one game in one file have to come together,
which takes one shuffle and no join.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ballpark.functions.parsing import parse_int
from ballpark.operators.runs import number_runs, with_run_start

RUNNING_SCORE_COLUMNS = [
    "file_seq", "row_idx", "gamepk", "inning", "half", "runs",
    "battingteam_score", "battingteam_score_diff",
]


def running_score(
    linescore_feed: DataFrame, keep: list[str] | None = None, block_rows: int | None = None
) -> DataFrame:
    """Every feed row with the batting side's score and lead before it.

    Empty or malformed ``runs`` add 0 and are returned NULL; a repeated row
    adds its runs again; a row whose half is not 0 or 1 gets NULL scores and
    adds nothing.  ``keep`` lists extra input columns to carry through.
    ``row_idx`` must count a file's rows without gaps; with ``block_rows`` it need
    not, at the cost of a second shuffle (see :func:`ballpark.operators.runs.number_runs`).
    """
    keep = keep or []
    rows = linescore_feed.select("file_seq", "row_idx", "gamePk", "inning", "half", "runs", *keep)
    if block_rows:
        rows = number_runs(rows, ["gamePk"], run_col="game_run", block_rows=block_rows)
    else:
        rows = with_run_start(rows, ["gamePk"], run_col="game_run")
    half = parse_int("half")
    runs = parse_int("runs")
    rows = rows.select(
        "file_seq", "row_idx", "game_run", *keep, F.col("gamePk").alias("game_text"),
        parse_int("gamePk", wide=True).alias("gamepk"),
        parse_int("inning").alias("inning"),
        half.alias("half"),
        runs.alias("runs"),
        F.when(half == 0, F.coalesce(runs, F.lit(0))).otherwise(0).alias("away_add"),
        F.when(half == 1, F.coalesce(runs, F.lit(0))).otherwise(0).alias("home_add"),
    )
    before = Window.partitionBy("file_seq", "game_text", "game_run").orderBy("row_idx").rowsBetween(
        Window.unboundedPreceding, -1
    )
    away = F.coalesce(F.sum("away_add").over(before), F.lit(0))
    home = F.coalesce(F.sum("home_add").over(before), F.lit(0))
    h = F.col("half")
    return rows.select(
        "file_seq", "row_idx", *keep, "gamepk", "inning", "half", "runs",
        F.when(h == 0, away).when(h == 1, home).cast("int").alias("battingteam_score"),
        F.when(h == 0, away - home).when(h == 1, home - away).cast("int").alias(
            "battingteam_score_diff"
        ),
    )


def _running_score_sql() -> str:
    from ballpark.functions.parsing import sql_int

    return f"""
WITH s AS (
  SELECT file_seq, row_idx, {sql_int('gamePk', True)} AS gamepk, {sql_int('inning')} AS inning,
         {sql_int('half')} AS half, {sql_int('runs')} AS runs,
         CASE WHEN lag(row_idx) OVER w IS NULL OR gamePk IS DISTINCT FROM lag(gamePk) OVER w
              THEN 1 ELSE 0 END AS st
  FROM linescore_feed WINDOW w AS (PARTITION BY file_seq ORDER BY row_idx)),
g AS (SELECT *, sum(st) OVER (PARTITION BY file_seq ORDER BY row_idx ROWS UNBOUNDED PRECEDING) AS game_run
      FROM s),
t AS (SELECT *,
        coalesce(sum(CASE WHEN half = 0 THEN coalesce(runs, 0) ELSE 0 END) OVER v, 0) AS away,
        coalesce(sum(CASE WHEN half = 1 THEN coalesce(runs, 0) ELSE 0 END) OVER v, 0) AS home
      FROM g WINDOW v AS (PARTITION BY file_seq, game_run ORDER BY row_idx
                          ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING))
SELECT file_seq, row_idx, gamepk, inning, half, runs,
       CAST(CASE WHEN half = 0 THEN away WHEN half = 1 THEN home END AS INTEGER) AS battingteam_score,
       CAST(CASE WHEN half = 0 THEN away - home WHEN half = 1 THEN home - away END AS INTEGER)
           AS battingteam_score_diff
FROM t"""


HALF_INNING_RUNNING_SCORE_SQL = _running_score_sql()
