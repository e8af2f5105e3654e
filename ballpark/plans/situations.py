"""What plays are worth: run expectancy, steal values and extra bases by outs.

``play_situation`` gives the outs and occupied bases before each play, and
``runner_play`` what its runners did.  Plays of one half-inning follow each
other by ``atbatindex``, then ``playindex``; their windows are partitioned by
half-inning, which holds a few dozen plays however large the tables are.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from ballpark.functions.baseball import extra_base_attempt
from ballpark.schemas import CAUGHT_STEALING_EVENTS, STOLEN_BASE_EVENTS

PLAY = ["gamepk", "atbatindex", "playindex"]
STATE = ["outs", "on_first", "on_second", "on_third"]


def _half_inning() -> WindowSpec:
    return Window.partitionBy("gamepk", "inning", "half").orderBy("atbatindex", "playindex")


def _plays_with_runs(runner_play: DataFrame, play_situation: DataFrame) -> DataFrame:
    """Plays of a known half-inning with the ``runs`` that scored on them."""
    scored = runner_play.where((F.col("endbase") == "HM") & ~F.col("is_out"))
    runs = scored.groupBy(PLAY).agg(F.count(F.lit(1)).alias("runs"))
    placed = play_situation.where(F.col("inning").isNotNull() & F.col("half").isNotNull())
    return placed.select(*PLAY, "inning", "half", *STATE).join(runs, PLAY, "left").fillna(0, ["runs"])


def _expectancy(plays: DataFrame) -> DataFrame:
    to_come = F.sum("runs").over(_half_inning().rowsBetween(Window.currentRow, Window.unboundedFollowing))
    return (
        plays.withColumn("to_come", to_come)
        .groupBy(STATE)
        .agg(F.count(F.lit(1)).alias("plays"), F.sum("to_come").alias("runs"))
        .withColumn("expected_runs", F.col("runs") / F.col("plays"))
    )


def run_expectancy_matrix(runner_play: DataFrame, play_situation: DataFrame) -> DataFrame:
    """Average runs from each state of outs and bases to the end of the half-inning.

    The play's own runs count.  An unknown number of outs or base is a state of
    its own; plays of an unknown half-inning are left out.
    """
    return _expectancy(_plays_with_runs(runner_play, play_situation))


RUN_EXPECTANCY_MATRIX_SQL = """
WITH plays AS (
  SELECT s.*, (SELECT count(*) FROM runner_play r
               WHERE r.gamepk = s.gamepk AND r.atbatindex = s.atbatindex AND r.playindex = s.playindex
                 AND NOT r.is_out AND r.endbase = 'HM') AS scored
  FROM play_situation s WHERE s.inning IS NOT NULL AND s.half IS NOT NULL),
rest AS (
  SELECT *, sum(scored) OVER (PARTITION BY gamepk, inning, half ORDER BY atbatindex DESC, playindex DESC) AS to_come
  FROM plays)
SELECT outs, on_first, on_second, on_third, count(*) AS plays, CAST(sum(to_come) AS BIGINT) AS runs,
       sum(to_come)::DOUBLE / count(*) AS expected_runs
FROM rest GROUP BY ALL
"""


def steal_run_values(runner_play: DataFrame, play_situation: DataFrame) -> DataFrame:
    """Runs that each runner's steal attempts added to what the half-inning was expected to bring.

    A play is worth its runs plus the expectancy of the next play's state (zero
    after the last play) minus that of its own.  Runners who try on the same
    play share its worth equally.
    """
    plays = _plays_with_runs(runner_play, play_situation)
    expected = _expectancy(plays).select(*(F.col(c).alias(f"{c}_") for c in STATE), "expected_runs")
    same_state = [F.col(c).eqNullSafe(F.col(f"{c}_")) for c in STATE]
    after = F.coalesce(F.lead("expected_runs").over(_half_inning()), F.lit(0.0))
    worth = plays.join(expected, same_state).select(*PLAY, (F.col("runs") + after - F.col("expected_runs")).alias("worth"))

    tries = runner_play.where(F.col("eventtype").isin(STOLEN_BASE_EVENTS + CAUGHT_STEALING_EVENTS))
    shared = tries.select(*PLAY, "runnerid", F.count(F.lit(1)).over(Window.partitionBy(PLAY)).alias("sharers"))
    return shared.join(worth, PLAY).groupBy("runnerid").agg(
        F.count(F.lit(1)).alias("attempts"), F.round(F.sum(F.col("worth") / F.col("sharers")), 6).alias("run_value")
    )


def runner_advancement_by_out_state(runner_play: DataFrame, play_situation: DataFrame) -> DataFrame:
    """Chances for an extra base on singles and doubles, tries and successes, by outs before the play.

    Plays whose outs are unknown form one row with ``outs`` null.
    """
    single = (F.col("eventtype") == "single") & F.col("startbase").isin("1B", "2B")
    double = (F.col("eventtype") == "double") & (F.col("startbase") == "1B")
    chances = runner_play.where(single | double).select(*PLAY, "is_out", extra_base_attempt().alias("tried"))
    counts = chances.join(play_situation.select(*PLAY, "outs"), PLAY, "left").groupBy("outs").agg(
        F.count(F.lit(1)).alias("chances"),
        F.count(F.when(F.col("tried"), 1)).alias("attempts"),
        F.count(F.when(F.col("tried") & ~F.col("is_out"), 1)).alias("taken"),
    )
    return counts.select(
        "*",
        (F.col("attempts") / F.col("chances")).alias("attempt_rate"),
        F.when(F.col("attempts") > 0, F.col("taken") / F.col("attempts")).alias("success_rate"),
    )


RUNNER_ADVANCEMENT_BY_OUT_STATE_SQL = """
WITH chance AS (
  SELECT s.outs, r.is_out,
         CASE WHEN r.eventtype = 'double' THEN r.endbase = 'HM'
              WHEN r.startbase = '2B' THEN r.endbase = 'HM'
              ELSE r.endbase IN ('3B', 'HM') END AS tried
  FROM runner_play r LEFT JOIN play_situation s USING (gamepk, atbatindex, playindex)
  WHERE (r.eventtype, r.startbase) IN (('single', '1B'), ('single', '2B'), ('double', '1B')))
SELECT outs, count(*) AS chances, count(*) FILTER (WHERE tried) AS attempts,
       count(*) FILTER (WHERE tried AND NOT is_out) AS taken,
       count(*) FILTER (WHERE tried)::DOUBLE / count(*) AS attempt_rate,
       count(*) FILTER (WHERE tried AND NOT is_out)::DOUBLE / nullif(count(*) FILTER (WHERE tried), 0) AS success_rate
FROM chance GROUP BY outs
"""
