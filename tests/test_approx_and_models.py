"""Sketches against exact counts, models against held-out games, ratings against brute force."""

import os
from collections import Counter
from datetime import datetime

import numpy as np
import pytest

from ballpark.operators.sketches import heavy_hitters
from ballpark.plans import approx
from ballpark.sources.tables import read_table


def _dir(scale):
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


def test_heavy_hitters_bounds_on_a_skewed_column(spark):
    # Made-up keys: one key holds a third of the rows, a few are frequent, the rest rare.
    keys = [1] * 3000 + [2] * 500 + [3] * 200 + [4] * 90 + list(range(100, 5300))
    df = spark.createDataFrame([(k,) for k in keys], "k long").repartition(7)
    exact, n = Counter(keys), len(keys)
    share, error = 0.02, 0.01
    got = {r.k: r.est for r in heavy_hitters(df, "k", share, error).collect()}
    for key, c in exact.items():
        if c > share * n:
            assert key in got
        if c < (share - error) * n:
            assert key not in got
    for key, est in got.items():
        assert exact[key] - error * n <= est <= exact[key]


def test_approx_top_aggressive_runners_bounds(spark):
    from ballpark.functions.baseball import aggressive_action

    rp = read_table(spark, _dir("sf0.1"), "runner_play")
    rows = [r.runnerid for r in rp.where(aggressive_action()).select("runnerid").collect()]
    exact, n = Counter(rows), len(rows)
    got = {r.runnerid: r.est_actions for r in approx.approx_top_aggressive_runners(rp).collect()}
    assert {k for k, c in exact.items() if c > 0.01 * n} <= set(got)
    assert not {k for k, c in exact.items() if c < 0.009 * n} & set(got)
    assert all(abs(est - exact[k]) <= 0.001 * n for k, est in got.items())
