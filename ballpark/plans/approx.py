"""Approximate answers with stated error bounds, for tables too large to count exactly."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ballpark.functions.baseball import aggressive_action
from ballpark.operators.sketches import heavy_hitters
from ballpark.plans.leaderboards import game_deficits

QUANTILES = [0.1, 0.25, 0.5, 0.75, 0.9]


def approx_top_aggressive_runners(
    runner_play: DataFrame, share: float = 0.01, error: float = 0.001
) -> DataFrame:
    """Runners holding more than ``share`` of all aggressive actions, counts within ``error``."""
    actions = runner_play.where(aggressive_action()).select("runnerid")
    return heavy_hitters(actions, "runnerid", share, error).withColumnRenamed("est", "est_actions")


def approx_deficit_quantiles(
    linescore: DataFrame, game: DataFrame, accuracy: int = 1000
) -> DataFrame:
    """Quantiles of the winners' deficits; ranks are within ``1 / accuracy`` of exact.

    ``percentile_approx`` keeps a mergeable quantile summary per task, so only
    the summaries meet in the final aggregation.
    """
    d = game_deficits(linescore, game)
    q = d.agg(F.percentile_approx("deficit", QUANTILES, accuracy).alias("q"))
    return q.select(
        F.posexplode(F.arrays_zip(F.array(*[F.lit(p) for p in QUANTILES]).alias("p"), F.col("q").alias("v")))
    ).select(F.col("col.p").cast("double").alias("p"), F.col("col.v").cast("int").alias("deficit"))
