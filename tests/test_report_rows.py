"""Team, game and runner reports on small made-up tables with results worked out by hand."""

import datetime as dt

import pytest

from ballpark.plans import feed_reports, games, runners, teams
from ballpark.schemas import GAME_FEED_COLUMNS, LINESCORE_FEED_COLUMNS, feed_schema

GAMES = (
    "gamepk long, gamedate timestamp_ntz, officialdate date, gametype string, codedgamestate string, awayteamid int, awayteamname string,"
    " awayteamscore int, hometeamid int, hometeamname string, hometeamscore int, venueid int, venuename string, scheduledinnings int"
)
HALVES = "gamepk long, inning int, half int, runs int, hits int, errors int, leftonbase int, battingteam_score_diff int"
PLAYS = "gamepk long, runnerid long, runnerfullname string"


def day(n):
    return dt.date(2031, 6, n)


@pytest.fixture(scope="module")
def game(spark):
    # Number, day, type, state, away id and score, home id and score, venue id and name.
    short = [
        (1, 1, "R", "F", 1, 3, 2, 2, 10, "A"),
        (2, 2, "R", "F", 2, 0, 1, 4, 10, "A"),
        (3, 2, "R", "O", 1, 5, 3, 5, None, ""),
        (4, 3, "S", "D", 3, 2, 1, 1, None, ""),
        (5, None, "R", "F", None, 1, 2, 2, 10, "a"),
        (6, 4, "R", "D", 1, None, 2, None, 10, "A"),
        (7, 5, "R", "F", 1, 6, 2, 0, None, "A"),
    ]
    rows = [
        (pk, d and dt.datetime(2031, 6, d, 10), d and day(d), kind, state, away, f"t{away} ", a, home, f"t{home}", h, venue, name, None if pk == 5 else 2)
        for pk, d, kind, state, away, a, home, h, venue, name in short
    ]
    return spark.createDataFrame(rows, GAMES)


@pytest.fixture(scope="module")
def linescore(spark):
    rows = [
        (1, 1, 0, None, 1, 0, None, 0), (1, 1, 1, 2, 2, 1, 3, 0), (1, 2, 0, 3, 4, 0, 1, -2), (1, 3, 1, None, None, 2, 1, -1),
        (2, 1, 0, 0, 0, 0, 0, 0), (2, 1, 1, 0, 1, 0, 1, 0), (2, 2, 0, 0, 0, 0, 0, 0), (2, 2, 1, 3, 3, 0, 0, 0),
        (5, 1, 0, 1, 1, 0, 0, 0), (5, 1, 1, 0, 0, 0, 0, -1), (5, 2, 0, 0, 0, 0, 0, 1), (5, 3, 1, 2, 2, 0, 0, -1),
        (99, 1, 0, 1, 1, 0, 0, 0), (99, 1, 1, 2, 0, 0, 0, -1), (99, 2, 0, 0, 0, 0, 0, -1),
    ]
    return spark.createDataFrame(rows, HALVES)


@pytest.fixture(scope="module")
def plays(spark):
    return spark.createDataFrame([(1, 7, "Ann"), (2, 7, "Ann"), (4, 7, "ANN"), (1, 8, "bob"), (1, 8, "Bob"), (98, 9, "Cy")], PLAYS)


def rows(df):
    return {tuple(r) for r in df.collect()}


def test_records_of_teams(game):
    assert rows(teams.team_standings(game)) == {
        ("R", 1, 4, 3, 0, 1, 1.0), ("R", 2, 4, 1, 3, 0, 0.25), ("R", 3, 1, 0, 0, 1, None), ("R", None, 1, 0, 1, 0, 0.0),
        ("S", 3, 1, 1, 0, 0, 1.0), ("S", 1, 1, 0, 1, 0, 0.0),
    }
    assert rows(teams.team_runs_scored_allowed(game)) == {(1, 5, 19, 9, 10), (2, 4, 4, 14, -10), (3, 2, 7, 6, 1), (None, 1, 1, 2, -1)}
    assert rows(teams.one_run_game_records(game)) == {(1, 1, 1), (2, 1, 1), (3, 1, 0), (None, 0, 1)}
    assert rows(teams.shutouts(game)) == {(1, 2, 0), (2, 0, 2)}
    assert rows(teams.head_to_head_records(game)) == {
        (1, 2, 3, 3, 0, 0), (2, 1, 3, 0, 3, 0), (1, 3, 2, 0, 1, 1), (3, 1, 2, 1, 0, 1), (None, 2, 1, 0, 1, 0), (2, None, 1, 1, 0, 0),
    }
    assert rows(teams.team_win_streaks(game)) == {(1, 2, 2), (2, 0, None), (3, 1, 4)}


def test_counts_of_games(game):
    assert rows(teams.venue_game_counts(game)) == {(10, "A", 3, 2, 9), (None, "", 2, 2, 13), (10, "a", 1, 1, 3), (None, "A", 1, 1, 6)}
    assert rows(teams.daily_game_counts(game)) == {
        (day(1), "R", 1, 1, 0), (day(2), "R", 2, 2, 0), (day(3), "S", 1, 0, 1), (None, "R", 1, 1, 0), (day(4), "R", 1, 0, 1), (day(5), "R", 1, 1, 0),
    }


def test_course_of_games(game, linescore, plays):
    assert rows(teams.walk_off_wins(linescore, game)) == {(2, 1, 2, 0), (5, 2, 3, -1)}
    assert rows(teams.lead_changes_per_game(linescore, game)) == {(1, 1), (2, 0), (5, 1), (99, 1)}
    assert rows(teams.extra_inning_games(linescore, game)) == {(1, "R", 2, 3)}
    assert rows(teams.score_reconciliation(linescore, game)) == {(2, 0, 0, 4, 3)}
    assert rows(teams.orphan_detail_rows(game, linescore, plays)) == {("linescore", 99, 3), ("runner_play", 98, 1)}
    boxes = {r[0]: tuple(r)[1:] for r in games.game_box_scores(game, linescore).collect()}
    assert boxes.keys() == {1, 2, 5}
    assert boxes[1] == (day(1), "t1 ", "t2", "x 3 x", "2 x x", 3, 2, 5, 2, 0, 3, 1, 4)


def test_names_and_numbers_of_runners(game, plays):
    assert rows(runners.canonical_runner_names(plays)) == {(7, "Ann", 2, 3), (8, "Bob", 2, 2), (9, "Cy", 1, 1)}
    assert rows(runners.runner_name_variants(plays)) == {(7, 2, "ANN", "Ann", 3), (8, 2, "Bob", "bob", 2)}
    assert {r.gametype: round(r.approx_runners) for r in runners.approx_distinct_runners(plays, game).collect()} == {"R": 2, "S": 1}


def test_linescores_arrive_after_their_game(spark):
    at = dt.datetime(2031, 6, 3, 16)
    files = spark.createDataFrame(
        [(1, "a", "games.csv", at), (2, "a", "linescores.csv", at), (3, "b", "linescores.csv", at.replace(day=9))],
        "file_seq long, archive string, member_name string, received_at timestamp_ntz",
    )
    dates = [("1", "2031-06-03 10:00:00"), ("1", "2031-06-03T13:00:00Z"), ("1", "soon"), ("2", None), ("3", "2031-06-04 16:00:00")]
    game_feed = [(1, i, pk, date, *[None] * (len(GAME_FEED_COLUMNS) - 2)) for i, (pk, date) in enumerate(dates)]
    halves = [(3, 0, "1"), (2, 0, "1"), (2, 1, "2"), (2, 2, "3"), (2, 3, "4")]
    linescore_feed = [(*h, *["1"] * (len(LINESCORE_FEED_COLUMNS) - 1)) for h in halves]
    found = feed_reports.feed_arrival_lag(
        files, spark.createDataFrame(game_feed, feed_schema(GAME_FEED_COLUMNS)), spark.createDataFrame(linescore_feed, feed_schema(LINESCORE_FEED_COLUMNS))
    )
    assert rows(found) == {(1, 2, at, at.replace(hour=13), 3.0), (3, 2, at, at.replace(day=4), -24.0)}
