"""Reports over the raw feeds: versions, arrival lag, duplicates, quality summary."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ballpark.functions.parsing import parse_int, parse_timestamp
from ballpark.operators.versions import latest_versions, with_arrival
from ballpark.plans.loads import clean_game_rows
from ballpark.schemas import GAME_COLUMNS, GAME_KEY
from ballpark.sources.tables import feed_rows


def game_version_history(game_feed: DataFrame) -> DataFrame:
    """Per game: how many versions and files, and how many distinct dates and scores."""
    rows = game_feed.select(
        "file_seq",
        parse_int("gamepk", wide=True).alias("gamepk"),
        parse_timestamp("gamedate").alias("ts"),
        F.col("gamedate").isNull().alias("null_date"),
        F.when(
            F.col("awayteamscore").isNotNull() & F.col("hometeamscore").isNotNull(),
            F.struct("awayteamscore", "hometeamscore"),
        ).alias("score"),
    ).where(F.col("gamepk").isNotNull())
    return rows.groupBy("gamepk").agg(
        F.count(F.lit(1)).alias("versions"),
        F.countDistinct("file_seq").alias("files"),
        F.min("file_seq").alias("first_file_seq"),
        F.max("file_seq").alias("last_file_seq"),
        F.countDistinct("ts").alias("distinct_dates"),
        F.count(F.when(F.col("null_date"), 1)).alias("null_dates"),
        F.countDistinct("score").alias("distinct_scores"),
    )


GAME_VERSION_HISTORY_SQL = """
SELECT gamepk, CAST(count(*) AS BIGINT) AS versions, CAST(count(DISTINCT file_seq) AS BIGINT) AS files,
       min(file_seq) AS first_file_seq, max(file_seq) AS last_file_seq,
       CAST(count(DISTINCT ts) AS BIGINT) AS distinct_dates,
       CAST(count(*) FILTER (WHERE raw_date IS NULL) AS BIGINT) AS null_dates,
       CAST(count(DISTINCT score) AS BIGINT) AS distinct_scores
FROM (SELECT file_seq,
             CASE WHEN regexp_full_match(gamepk, '^ *[+-]?[0-9]+ *$')
                  THEN TRY_CAST(trim(gamepk, ' ') AS BIGINT) END AS gamepk,
             gamedate AS raw_date,
             CASE WHEN regexp_full_match(gamedate,
                         '^[0-9]{4}-[0-9]{2}-[0-9]{2}[ T][0-9]{2}:[0-9]{2}:[0-9]{2}Z?$')
                  THEN TRY_CAST(substr(gamedate, 1, 10) || ' ' || substr(gamedate, 12, 8) AS TIMESTAMP)
             END AS ts,
             CASE WHEN awayteamscore IS NOT NULL AND hometeamscore IS NOT NULL
                  THEN awayteamscore || '|' || hometeamscore END AS score
      FROM game_feed) t
WHERE gamepk IS NOT NULL
GROUP BY gamepk
"""


def feed_arrival_lag(feed_files: DataFrame, game_feed: DataFrame, linescore_feed: DataFrame) -> DataFrame:
    """Hours between a game's start and the arrival of its first linescores."""
    first = (
        linescore_feed.select(parse_int("gamePk", wide=True).alias("gamepk"), "file_seq")
        .where(F.col("gamepk").isNotNull())
        .groupBy("gamepk")
        .agg(F.min("file_seq").alias("first_file_seq"))
    )
    times = (
        game_feed.select(
            parse_int("gamepk", wide=True).alias("gamepk"), parse_timestamp("gamedate").alias("ts")
        )
        .where(F.col("gamepk").isNotNull() & F.col("ts").isNotNull())
        .groupBy("gamepk")
        .agg(F.max("ts").alias("game_time"))
    )
    arrivals = feed_files.select(
        F.col("file_seq").alias("first_file_seq"), F.col("received_at").alias("first_seen")
    )
    lag_seconds = F.expr("timestampdiff(MICROSECOND, game_time, first_seen)") / 1e6
    return (
        first.join(times, "gamepk", "inner")
        .join(arrivals, "first_file_seq", "left")
        .select(
            "gamepk", "first_file_seq", "first_seen", "game_time",
            (lag_seconds / 3600.0).cast("double").alias("lag_hours"),
        )
    )


FEED_ARRIVAL_LAG_SQL = """
WITH first AS (
  SELECT TRY_CAST(trim(gamePk, ' ') AS BIGINT) AS gamepk, min(file_seq) AS first_file_seq
  FROM linescore_feed WHERE regexp_full_match(gamePk, '^ *[+-]?[0-9]+ *$') GROUP BY 1),
times AS (
  SELECT gamepk, max(ts) AS game_time FROM (
    SELECT CASE WHEN regexp_full_match(gamepk, '^ *[+-]?[0-9]+ *$')
                THEN TRY_CAST(trim(gamepk, ' ') AS BIGINT) END AS gamepk,
           CASE WHEN regexp_full_match(gamedate,
                       '^[0-9]{4}-[0-9]{2}-[0-9]{2}[ T][0-9]{2}:[0-9]{2}:[0-9]{2}Z?$')
                THEN TRY_CAST(substr(gamedate, 1, 10) || ' ' || substr(gamedate, 12, 8) AS TIMESTAMP)
           END AS ts
    FROM game_feed) t
  WHERE gamepk IS NOT NULL AND ts IS NOT NULL GROUP BY gamepk)
SELECT f.gamepk, f.first_file_seq, ff.received_at AS first_seen, t.game_time,
       (epoch(ff.received_at) - epoch(t.game_time)) / 3600.0 AS lag_hours
FROM first f JOIN times t ON f.gamepk = t.gamepk
LEFT JOIN feed_files ff ON ff.file_seq = f.first_file_seq
"""


def ignored_same_date_corrections(feed_files: DataFrame, game_feed: DataFrame) -> DataFrame:
    """Versions that change a game but lose to the winner only because their date is equal."""
    rows = clean_game_rows(feed_rows(game_feed, feed_files, "games"))
    winners = latest_versions(with_arrival(rows, 1), GAME_KEY, "gamedate", GAME_COLUMNS)
    w = winners.select(
        "gamepk",
        F.struct(*[F.col(c) for c in GAME_COLUMNS if c != "gamepk"]).alias("w"),
    )
    cand = rows.join(w, "gamepk", "inner").where(
        F.col("gamedate").isNotNull() & (F.col("gamedate") == F.col("w.gamedate"))
    )
    diffs = [
        F.when(~F.col(c).eqNullSafe(F.col(f"w.{c}")), F.lit(c))
        for c in GAME_COLUMNS if c != "gamepk"
    ]
    changed = F.concat_ws(",", *diffs)
    return cand.select("file_seq", "row_idx", "gamepk", changed.alias("changed_columns")).where(
        F.col("changed_columns") != ""
    )


def duplicate_key_violations(game_feed: DataFrame, linescore_feed: DataFrame) -> DataFrame:
    """Feed keys occurring in more than one row, with their copies and files."""
    games = game_feed.select(
        "file_seq", parse_int("gamepk", wide=True).cast("string").alias("key_text")
    ).where(F.col("key_text").isNotNull())
    parts = [parse_int("gamePk", wide=True), parse_int("inning"), parse_int("half")]
    lines = linescore_feed.select(
        "file_seq",
        F.when(
            parts[0].isNotNull() & parts[1].isNotNull() & parts[2].isNotNull(),
            F.concat_ws("|", *[p.cast("string") for p in parts]),
        ).alias("key_text"),
    ).where(F.col("key_text").isNotNull())
    out = []
    for feed, df in (("games", games), ("linescores", lines)):
        g = df.groupBy("key_text").agg(
            F.count(F.lit(1)).alias("copies"), F.countDistinct("file_seq").alias("files")
        )
        out.append(g.where(F.col("copies") >= 2).select(F.lit(feed).alias("feed"), "key_text", "copies", "files"))
    return reduce(DataFrame.unionByName, out)


DUPLICATE_KEY_VIOLATIONS_SQL = """
WITH g AS (
  SELECT file_seq, CAST(TRY_CAST(trim(gamepk, ' ') AS BIGINT) AS VARCHAR) AS key_text
  FROM game_feed WHERE regexp_full_match(gamepk, '^ *[+-]?[0-9]+ *$')),
l AS (
  SELECT file_seq, CAST(TRY_CAST(trim(gamePk, ' ') AS BIGINT) AS VARCHAR) || '|' ||
                   CAST(TRY_CAST(trim(inning, ' ') AS INTEGER) AS VARCHAR) || '|' ||
                   CAST(TRY_CAST(trim(half, ' ') AS INTEGER) AS VARCHAR) AS key_text
  FROM linescore_feed
  WHERE regexp_full_match(gamePk, '^ *[+-]?[0-9]+ *$') AND regexp_full_match(inning, '^ *[+-]?[0-9]+ *$')
    AND regexp_full_match(half, '^ *[+-]?[0-9]+ *$'))
SELECT 'games' AS feed, key_text, CAST(count(*) AS BIGINT) AS copies,
       CAST(count(DISTINCT file_seq) AS BIGINT) AS files
FROM g WHERE key_text IS NOT NULL GROUP BY key_text HAVING count(*) >= 2
UNION ALL
SELECT 'linescores', key_text, CAST(count(*) AS BIGINT), CAST(count(DISTINCT file_seq) AS BIGINT)
FROM l WHERE key_text IS NOT NULL GROUP BY key_text HAVING count(*) >= 2
"""


def feed_quality_summary(report: DataFrame) -> DataFrame:
    """One row per feed from a file acceptance report."""
    loaded = F.col("status") == "loaded"
    return report.groupBy("feed").agg(
        F.count(F.lit(1)).alias("files"),
        F.sum("row_count").cast("bigint").alias("row_count"),
        F.count(F.when(F.col("bad_rows") > 0, 1)).alias("bad_files"),
        F.sum("bad_rows").cast("bigint").alias("bad_rows"),
        F.count(F.when(loaded, 1)).alias("loaded_files"),
        F.coalesce(F.sum(F.when(loaded, F.col("row_count"))), F.lit(0)).cast("bigint").alias("loaded_rows"),
    )



def _quality_summary_sql() -> str:
    from ballpark.operators.quality import FILE_ACCEPTANCE_REPORT_SQL

    return f"""
SELECT feed, CAST(count(*) AS BIGINT) AS files, CAST(sum(row_count) AS BIGINT) AS row_count,
       CAST(count(*) FILTER (WHERE bad_rows > 0) AS BIGINT) AS bad_files,
       CAST(sum(bad_rows) AS BIGINT) AS bad_rows,
       CAST(count(*) FILTER (WHERE status = 'loaded') AS BIGINT) AS loaded_files,
       CAST(coalesce(sum(row_count) FILTER (WHERE status = 'loaded'), 0) AS BIGINT) AS loaded_rows
FROM ({FILE_ACCEPTANCE_REPORT_SQL}) r GROUP BY feed"""


FEED_QUALITY_SUMMARY_SQL = _quality_summary_sql()
