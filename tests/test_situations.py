"""Run expectancy, steal values and turning points on small made-up rows with results worked out by hand."""

import pytest

from ballpark.plans import games, situations


@pytest.fixture(scope="module")
def situation(spark):
    rows = [
        (1, 0, 0, 1, 0, 0, False, False, False),  # nobody on: the batter singles
        (1, 1, 0, 1, 0, 0, True, False, False),  # two runners try to steal, one is caught
        (1, 2, 0, 1, 0, 1, False, True, False),  # a run scores
        (1, 3, 0, 1, 1, 0, False, False, False),  # the other side: nothing
        (1, 4, 0, None, None, 0, False, False, False),  # unknown half-inning
        (2, 0, 0, 1, 0, None, True, False, False),  # unknown outs, a run scores
    ]
    return spark.createDataFrame(
        rows, "gamepk long, atbatindex int, playindex int, inning int, half int, outs int, on_first boolean, on_second boolean, on_third boolean"
    )


@pytest.fixture(scope="module")
def plays(spark):
    rows = [
        (1, 0, 0, 7, "single", "B", "1B", False),
        (1, 1, 0, 7, "stolen_base_2b", "1B", "2B", False),
        (1, 1, 0, 8, "caught_stealing_3b", "2B", "3B", True),
        (1, 2, 0, 7, "single", "2B", "HM", False),
        (1, 4, 0, 9, "stolen_base_home", "3B", "HM", False),
        (2, 0, 0, 9, "double", "1B", "HM", False),
        (3, 0, 0, 9, "single", "1B", "HM", True),
    ]
    return spark.createDataFrame(
        rows, "gamepk long, atbatindex int, playindex int, runnerid long, eventtype string, startbase string, endbase string, is_out boolean"
    )


def rows(df):
    return {tuple(r) for r in df.collect()}


def test_run_expectancy(plays, situation):
    assert rows(situations.run_expectancy_matrix(plays, situation)) == {
        (0, False, False, False, 2, 1, 0.5),
        (0, True, False, False, 1, 1, 1.0),
        (1, False, True, False, 1, 1, 1.0),
        (None, True, False, False, 1, 1, 1.0),
    }


def test_runners_share_the_worth_of_a_steal(plays, situation, spark):
    # The state after the attempt is expected to bring as much as the one before; the unknown half-inning is left out.
    assert rows(situations.steal_run_values(plays, situation)) == {(7, 1, 0.0), (8, 1, 0.0)}
    last = situation.where("atbatindex <> 2 or gamepk <> 1")
    # Without a next play the attempt ends the half-inning; what was expected before it is nothing as well.
    assert rows(situations.steal_run_values(plays, last)) == {(7, 1, 0.0), (8, 1, 0.0)}
    more = situation.union(spark.createDataFrame([(4, 0, 0, 1, 0, 0, True, False, False)], situation.schema))
    # Expected before: (1 + 0) / 2 runs; after: 1 run; half of the gain for each of two runners.
    assert rows(situations.steal_run_values(plays, more)) == {(7, 1, 0.25), (8, 1, 0.25)}


def test_advancement_by_outs(plays, situation):
    assert rows(situations.runner_advancement_by_out_state(plays, situation)) == {(1, 1, 1, 1, 1.0, 1.0), (None, 2, 2, 1, 1.0, 0.5)}


def test_turning_points(spark):
    games_table = spark.createDataFrame(
        [(1, 10, 3, 20, 1), (2, None, 2, 20, 0), (3, 10, 0, 20, 4), (4, 10, 1, 20, 1), (5, 10, 1, 20, 0)],
        "gamepk long, awayteamid int, awayteamscore int, hometeamid int, hometeamscore int",
    )
    halves = [(g, i, h, d) for g, lead in ((1, 1), (2, 0), (3, 0), (4, 0)) for i, h, d in ((1, 0, 0), (1, 1, -lead))]
    linescore = spark.createDataFrame(halves, "gamepk long, inning int, half int, battingteam_score_diff int")
    # Away sides win 2 of 3 games from the start, the one game with a lead of one, and 1 of 2 level ones.
    found = {r.gamepk: (r.winnerid, r.inning, r.half, round(r.chance_before, 6), r.swing) for r in games.game_turning_points(linescore, games_table).collect()}
    assert found == {
        1: (10, 1, 0, 0.666667, 0.333333),
        2: (None, 1, 1, 0.5, 0.5),
        3: (20, 1, 1, 0.5, 0.5),
    }
