"""Properties: partitioning does not change answers; loaded keys are unique."""

import pytest
from ballpark.plans import loads
from ballpark.schemas import GAME_KEY, LINESCORE_KEY, RUNNER_PLAY_KEY
from ballpark.sources.tables import read_table


def test_loaded_keys_are_unique(spark, sf001):
    ff = read_table(spark, sf001, "feed_files")
    cases = [
        (loads.load_games(ff, read_table(spark, sf001, "game_feed"))[0], GAME_KEY),
        (loads.load_linescores(ff, read_table(spark, sf001, "linescore_feed"))[0], LINESCORE_KEY),
        (loads.load_runner_plays(ff, read_table(spark, sf001, "runner_feed"))[0], RUNNER_PLAY_KEY),
    ]
    for table, key in cases:
        assert table.groupBy(*key).count().where("count > 1").count() == 0
        assert table.where(" OR ".join(f"{k} IS NULL" for k in key)).count() == 0
