"""Leaderboards, ratings and CSV parsing on small made-up rows with results worked out by hand."""

import tempfile
import zipfile

import numpy as np
import pytest
from pyspark.sql import functions as F

from ballpark.functions.parsing import is_uuid, parse_int
from ballpark.plans import games, run_ratings

GAMES = "gamepk long, gamedate timestamp_ntz, gametype string, awayteamid int, awayteamname string, awayteamscore int, hometeamid int, hometeamname string, hometeamscore int"
PLAYS = "gamepk long, atbatindex int, playindex int, runnerid long, runnerfullname string, eventtype string, startbase string, endbase string, is_out boolean"


@pytest.fixture(scope="module")
def game(spark):
    rows = [
        (1, "R", 1, "Ants", 3, 2, "Bees", 2),
        (2, "R", 2, "Bees", 1, 1, "Ants", 1),
        (3, "R", 1, "Ants", None, 2, "Bees", None),
        (4, "S", 1, "Ants", 5, 2, "Bees", 0),
        (5, "R", 2, "Bees", 2, None, "Cats", 6),
        (6, "R", None, "Cats", 4, 1, "Ants", 1),
    ]
    df = spark.createDataFrame(rows, "gamepk long, gametype string, awayteamid int, awayteamname string, awayteamscore int, hometeamid int, hometeamname string, hometeamscore int")
    return df.withColumn("gamedate", F.expr("timestamp_ntz '2025-04-01 12:00:00' + make_dt_interval(cast(gamepk as int))")).select(*[c.split()[0] for c in GAMES.split(", ")])


@pytest.fixture(scope="module")
def linescore(spark):
    # Game 1 is won by the away side, which trailed by 2 at worst; game 5 by the home side, never behind.
    rows = [(1, 1, 0, 1, 0), (1, 1, 1, 2, 0), (1, 2, 0, 1, -2), (1, 2, 1, 2, 1), (1, 3, 0, 1, -1), (4, 1, 0, 1, -1), (5, 1, 0, 2, 0), (5, 1, 1, None, 0), (5, 2, 1, None, 3), (2, 1, 0, 2, -9)]
    return spark.createDataFrame(rows, "gamepk long, inning int, half int, battingteamid int, battingteam_score_diff int")


@pytest.fixture(scope="module")
def plays(spark):
    rows = [
        (7, "Ann", "single", "1B", "3B", False), (7, "Ann", "single", "1B", "HM", False), (7, "Ann", "single", "2B", "HM", True),
        (7, "Ann", "single", "1B", "2B", False), (8, "Bob", "double", "1B", "HM", False), (8, "Bob", "double", "2B", "HM", False),
        (8, "Bob", "single", "2B", None, False), (8, "Bob", "stolen_base_2b", "1B", "2B", False), (8, "Bob", "pickoff_1b", "1B", "1B", True),
        (9, "Cy", "single", "3B", "HM", False),
    ]
    return spark.createDataFrame([(1, i, 0, *r) for i, r in enumerate(rows)], PLAYS)


def rows(df):
    return [tuple(r) for r in df.collect()]


def test_text_that_ends_in_a_line_break_does_not_parse(spark):
    df = spark.createDataFrame([("12\n", "0a0a0a0a-0a0a-0a0a-0a0a-0a0a0a0a0a0a\n"), (" 12 ", "0a0a0a0a-0a0a-0a0a-0a0a-0a0a0a0a0a0a")], "a string, b string")
    assert rows(df.select(parse_int("a"), is_uuid("b"))) == [(None, False), (12, True)]


def test_scoring_plays_keep_the_score(spark):
    run = lambda at, runner, name, base="HM", out=False: (1, at, 0, runner, name, "single", "B", base, out)
    plays = [run(1, 3, "Cy"), run(1, 2, "Bo"), run(1, 4, "Di", "3B"), run(2, 9, "Eve"), run(3, 8, "Flo"), run(3, 7, "Gus"), run(4, 1, "Hal", out=True), run(5, 1, "Ina"), run(6, 2, "Jo")]
    sides = [(1, 1, 0, None, 0), (1, 2, 0, 1, 1), (1, 3, 0, 2, 1), (1, 4, 0, 2, 1), (1, 6, 0, None, None)]  # the side of plays 5 and 6 is unknown
    found = games.game_scoring_plays(spark.createDataFrame(plays, PLAYS), spark.createDataFrame(sides, "gamepk long, atbatindex int, playindex int, inning int, half int"))
    assert sorted(rows(found)) == [
        (1, 1, 0, None, 0, 2, "Bo, Cy", 2, 0, True),
        (1, 2, 0, 1, 1, 1, "Eve", 2, 1, False),
        (1, 3, 0, 2, 1, 2, "Gus, Flo", 2, 3, True),
    ]


def test_run_ratings_minimise_the_shrunken_errors(game):
    game = game.withColumn("venueid", F.when(F.col("gamepk") != 4, F.col("gamepk") % 2).cast("int"))
    found = {(r.kind, r.id): (r.results, r.runs) for r in run_ratings.schedule_adjusted_run_ratings(game).collect()}
    results = []
    for g in game.where("awayteamscore IS NOT NULL AND hometeamscore IS NOT NULL").collect():
        results.append(((("batting", g.awayteamid), ("fielding", g.hometeamid), ("venue", g.venueid)), 0, g.awayteamscore))
        results.append(((("batting", g.hometeamid), ("fielding", g.awayteamid), ("venue", g.venueid)), 1, g.hometeamscore))
    terms = sorted({t for r in results for t in r[0]}, key=repr)
    # Least squares with one more row per shrunken term.
    a = np.array([[float(t in r[0]) for t in terms] + [1.0, r[1]] for r in results] + np.eye(len(terms), len(terms) + 2).tolist())
    best = np.linalg.lstsq(a, np.array([r[2] for r in results] + [0] * len(terms), float), rcond=None)[0]
    assert found.keys() == set(terms)
    for i, t in enumerate(terms):
        assert found[t] == (sum(t in r[0] for r in results), pytest.approx(best[i] + best[-2] + best[-1] / 2))
    assert run_ratings.schedule_adjusted_run_ratings(game.limit(0)).collect() == []
