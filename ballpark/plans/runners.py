"""Runner analytics over ``runner_play``.

Per-runner queries group by ``runnerid`` with partial aggregation, so a runner
who appears in a large share of all rows is reduced inside every task before
the shuffle.  Name queries aggregate twice -- first per (runner, name), then
per runner -- which keeps the second shuffle to one row per spelling.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ballpark.functions.baseball import aggressive_action, extra_base_attempt
from ballpark.schemas import (
    CAUGHT_STEALING_EVENTS,
    PICKOFF_EVENTS,
    STOLEN_BASE_EVENTS,
)


def _count(cond) -> F.Column:
    return F.count(F.when(cond, 1))


def _in(events: list[str]) -> F.Column:
    return F.col("eventtype").isin(events)


def _sql_list(values: list[str]) -> str:
    return "(" + ", ".join(f"'{v}'" for v in values) + ")"


def runner_baserunning_summary(runner_play: DataFrame) -> DataFrame:
    """One baserunning line per runner id (names ignored)."""
    safe = F.col("is_out") == F.lit(False)
    return runner_play.groupBy("runnerid").agg(
        F.count(F.lit(1)).alias("plays"),
        _count(_in(STOLEN_BASE_EVENTS)).alias("stolen_bases"),
        _count(_in(CAUGHT_STEALING_EVENTS)).alias("caught_stealing"),
        _count(_in(PICKOFF_EVENTS)).alias("pickoffs"),
        _count(safe & extra_base_attempt()).alias("extra_bases_taken"),
        _count(aggressive_action()).alias("aggressive_actions"),
        _count((F.col("is_out") == F.lit(True)) & (F.col("startbase") != "B")).alias("outs_on_bases"),
    )


def stolen_base_success_rates(runner_play: DataFrame) -> DataFrame:
    out = runner_play.groupBy("runnerid").agg(
        _count(_in(STOLEN_BASE_EVENTS)).alias("stolen_bases"),
        _count(_in(CAUGHT_STEALING_EVENTS)).alias("caught"),
    )
    attempts = F.col("stolen_bases") + F.col("caught")
    return out.select(
        "runnerid", "stolen_bases", "caught", attempts.alias("attempts"),
        (F.col("stolen_bases") / attempts).cast("double").alias("success_rate"),
    ).where(F.col("attempts") > 0)


STOLEN_BASE_SUCCESS_RATES_SQL = f"""
SELECT runnerid, sb AS stolen_bases, cs AS caught, sb + cs AS attempts,
       sb::DOUBLE / (sb + cs) AS success_rate
FROM (SELECT runnerid,
        CAST(count(*) FILTER (WHERE eventtype IN {_sql_list(STOLEN_BASE_EVENTS)}) AS BIGINT) AS sb,
        CAST(count(*) FILTER (WHERE eventtype IN {_sql_list(CAUGHT_STEALING_EVENTS)}) AS BIGINT) AS cs
      FROM runner_play GROUP BY runnerid) t
WHERE sb + cs > 0
"""


def _advance_rates(runner_play: DataFrame, startbase: str, ends: list[str]) -> DataFrame:
    opp = runner_play.where((F.col("eventtype") == "single") & (F.col("startbase") == startbase))
    ok = (F.col("is_out") == F.lit(False)) & F.col("endbase").isin(ends)
    out = opp.groupBy("runnerid").agg(
        F.count(F.lit(1)).alias("opportunities"), _count(ok).alias("successes")
    )
    return out.withColumn("rate", (F.col("successes") / F.col("opportunities")).cast("double"))


def first_to_third_rates(runner_play: DataFrame) -> DataFrame:
    """How often a runner on first reached third or home safely on a single."""
    return _advance_rates(runner_play, "1B", ["3B", "HM"])


def scoring_from_second_rates(runner_play: DataFrame) -> DataFrame:
    """How often a runner on second scored safely on a single."""
    return _advance_rates(runner_play, "2B", ["HM"])


def _advance_rates_sql(startbase: str, ends: str) -> str:
    return f"""
SELECT runnerid, CAST(count(*) AS BIGINT) AS opportunities,
       CAST(count(*) FILTER (WHERE is_out = false AND endbase IN {ends}) AS BIGINT) AS successes,
       count(*) FILTER (WHERE is_out = false AND endbase IN {ends})::DOUBLE / count(*) AS rate
FROM runner_play WHERE eventtype = 'single' AND startbase = '{startbase}'
GROUP BY runnerid
"""


FIRST_TO_THIRD_RATES_SQL = _advance_rates_sql("1B", "('3B', 'HM')")
SCORING_FROM_SECOND_RATES_SQL = _advance_rates_sql("2B", "('HM')")


def _name_counts(runner_play: DataFrame) -> DataFrame:
    return runner_play.groupBy("runnerid", "runnerfullname").agg(F.count(F.lit(1)).alias("n"))


def runner_name_variants(runner_play: DataFrame) -> DataFrame:
    """Runner ids stored under two or more exact spellings."""
    out = _name_counts(runner_play).groupBy("runnerid").agg(
        F.count("runnerfullname").alias("variants"),
        F.min("runnerfullname").alias("min_name"),
        F.max("runnerfullname").alias("max_name"),
        F.sum("n").cast("bigint").alias("row_count"),
    )
    return out.where(F.col("variants") >= 2)


RUNNER_NAME_VARIANTS_SQL = """
SELECT runnerid, CAST(count(DISTINCT runnerfullname) AS BIGINT) AS variants,
       min(runnerfullname) AS min_name, max(runnerfullname) AS max_name,
       CAST(count(*) AS BIGINT) AS row_count
FROM runner_play GROUP BY runnerid HAVING count(DISTINCT runnerfullname) >= 2
"""


def canonical_runner_names(runner_play: DataFrame) -> DataFrame:
    """The most frequent spelling per runner id; ties go to the smallest name."""
    return _name_counts(runner_play).groupBy("runnerid").agg(
        F.min_by("runnerfullname", F.struct(-F.col("n"), F.col("runnerfullname"))).alias(
            "canonical_name"
        ),
        F.count("runnerfullname").alias("spellings"),
        F.sum("n").cast("bigint").alias("row_count"),
    )


CANONICAL_RUNNER_NAMES_SQL = """
SELECT runnerid, arg_min(runnerfullname, (-n, runnerfullname)) AS canonical_name,
       CAST(count(runnerfullname) AS BIGINT) AS spellings, CAST(sum(n) AS BIGINT) AS row_count
FROM (SELECT runnerid, runnerfullname, count(*) AS n FROM runner_play GROUP BY 1, 2) t
GROUP BY runnerid
"""


def approx_distinct_runners(runner_play: DataFrame, game: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Distinct runners per game type, estimated with HyperLogLog++ (relative SD ``rsd``)."""
    return (
        runner_play.select("gamepk", "runnerid")
        .join(game.select("gamepk", "gametype"), "gamepk", "inner")
        .groupBy("gametype")
        .agg(F.approx_count_distinct("runnerid", rsd).cast("double").alias("approx_runners"))
    )


def runs_charged_by_pitcher(feed_files: DataFrame, runner_feed: DataFrame) -> DataFrame:
    """Runs, earned runs and runs batted in charged to each responsible pitcher.

    Scoring segments (``end`` = 'score') of the runners files the load accepts;
    a runner's run on a play counts once, from its first arrival, so games
    sent again do not count twice.  The key columns are parsed like the load
    parses them.
    """
    from ballpark.functions.parsing import parse_flag, parse_int
    from ballpark.operators import quality
    from ballpark.operators.versions import first_arrivals, with_arrival
    from ballpark.sources.tables import feed_rows

    rows = feed_rows(runner_feed, feed_files, "runners")
    loaded = quality.loaded_rows(rows, quality.runners_report(feed_files, rows), "runners")
    scored = loaded.where(F.col("end") == "score").select(
        "file_seq", "row_idx",
        parse_int("gamePk", wide=True).alias("gamepk"), parse_int("atBatIndex").alias("atbatindex"),
        parse_int("playIndex").alias("playindex"), parse_int("runnerid", wide=True).alias("runnerid"),
        parse_int("responsiblepitcherid", wide=True).alias("pitcherid"),
        parse_flag("earned").alias("earned"), parse_flag("rbi").alias("rbi"),
    )
    keys = ["gamepk", "atbatindex", "playindex", "runnerid"]
    runs = first_arrivals(with_arrival(scored, 1), keys, keys + ["pitcherid", "earned", "rbi"])
    return runs.groupBy("pitcherid").agg(
        F.count(F.lit(1)).alias("runs"),
        F.count(F.when(F.col("earned"), 1)).alias("earned_runs"),
        F.count(F.when(F.col("rbi"), 1)).alias("rbi_runs"),
    )


def _runs_charged_sql() -> str:
    from ballpark.functions.parsing import sql_int
    from ballpark.operators.quality import _report_sql

    return f"""
WITH loaded AS (SELECT file_seq FROM ({_report_sql()}) r WHERE feed = 'runners' AND status = 'loaded'),
s AS (
  SELECT file_seq, row_idx, {sql_int('gamePk', True)} AS gamepk, {sql_int('atBatIndex')} AS atbatindex,
         {sql_int('playIndex')} AS playindex, {sql_int('runnerid', True)} AS runnerid,
         {sql_int('responsiblepitcherid', True)} AS pitcherid,
         coalesce(earned = 'True', false) AS earned, coalesce(rbi = 'True', false) AS rbi
  FROM runner_feed WHERE "end" = 'score' AND file_seq IN (SELECT file_seq FROM loaded)),
f AS (
  SELECT arg_min(struct_pack(p := pitcherid, e := earned, r := rbi), (file_seq, row_idx)) AS w
  FROM s GROUP BY gamepk, atbatindex, playindex, runnerid)
SELECT w.p AS pitcherid, CAST(count(*) AS BIGINT) AS runs,
       CAST(count(*) FILTER (WHERE w.e) AS BIGINT) AS earned_runs,
       CAST(count(*) FILTER (WHERE w.r) AS BIGINT) AS rbi_runs
FROM f GROUP BY w.p"""


RUNS_CHARGED_BY_PITCHER_SQL = _runs_charged_sql()
