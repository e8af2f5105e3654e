"""Runs, the segment fold and the running score against row-by-row statements of the same rules."""

import os

import pytest

from ballpark.operators.fold import fold_runner_segments
from ballpark.operators.runs import feed_runs, with_previous_row
from ballpark.operators.scoring import running_score
from ballpark.plans.teams import team_run_differential_trend
from ballpark.schemas import RUNNER_FEED_SCHEMA
from ballpark.sources.tables import read_table
from helpers import rows_of
from sequential import RUNNER_KEYS, runs, running_scores

SCALES = ["sf0.01", "odd"]


def _rows(df):
    return [r.asDict() for r in df.collect()]


@pytest.mark.parametrize("scale", SCALES)
def test_feed_runs_match_sequential_scan(spark, scale):
    rf = read_table(spark, os.path.join(os.environ["TEST_DATA_DIR"], scale), "runner_feed")
    got = {(r.file_seq, r.row_idx): (r.run_no, r.seq, r.run_len) for r in feed_runs(rf).collect()}
    expected = {}
    for seq, run_no, run in runs(_rows(rf), RUNNER_KEYS):
        for i, r in enumerate(run, 1):
            expected[(seq, r["row_idx"])] = (run_no, i, len(run))
    assert got == expected


def _segment(row_idx, origin, start, end, out_base, is_out, event, reason, runner="7", play="0"):
    return (1, row_idx, "900", "3", play, runner, None, "Made Up Runner", origin, start, end,
            out_base, is_out, None, event, None, reason, None, None, None, None, None)


#: By run: start, end and reached base, out, event and reason of the segments below, worked out by hand.
FOLDED = {
    1: ("1B", "4B", "2B", True, "single", "r2"),  # out at home on a later segment keeps its spelling
    2: ("2B", "HM", "HM", False, "single", "r3"),  # scored first; the earlier advance comes second
    3: ("B", "", "", False, "strikeout", "r5"),
    4: ("1B", "3B", "3B", False, "single", "r6"),
    5: ("B", "1B", "1B", False, "walk", "r8"),
    6: ("B", "2B", None, True, "walk", "r9"),
    7: ("B", "1B", "1B", False, "walk", "r10"),  # another runner's row split the play
}


def test_fold_handles_odd_segment_orders(spark):
    # Invented segments covering reversed order, an out after a safe advance,
    # a later out at home written 4B, an empty end and a lower-case flag.
    rows = [
        _segment(0, "1B", "1B", "2B", "", "False", "single", "r1", play="1"),
        _segment(1, "1B", "2B", "", "4B", "True", "field_error", "r2", play="1"),
        _segment(2, "2B", "3B", "score", "", "False", "wild_pitch", "r3", play="2"),
        _segment(3, "2B", "2B", "3B", "", "False", "single", "r4", play="2"),
        _segment(4, "", "", "", "", "false", "strikeout", "r5", play="3"),
        _segment(5, "1B", "1B", "3B", "", "False", "single", "r6", play="4"),
        _segment(6, "1B", "2B", "2B", "", "False", "double", "r7", play="4"),
        _segment(7, "", "", "1B", "", "False", "walk", "r8", play="5"),
        _segment(8, "", "", "", "2B", "True", "walk", "r9", play="6"),
        _segment(9, "", "", "1B", "", "False", "walk", "r10", play="5"),
    ]
    df = spark.createDataFrame(rows, RUNNER_FEED_SCHEMA)
    columns = ["startbase", "endbase", "reachedbase", "is_out", "eventtype", "movementreason"]
    folded = {n: {r["run_no"]: tuple(r[c] for c in columns) for r in fold_runner_segments(df, n).collect()} for n in (False, True)}
    assert folded[False] == FOLDED
    assert folded[True] == FOLDED | {1: ("1B", "HM", *FOLDED[1][2:])}


@pytest.mark.parametrize("scale", SCALES)
def test_running_score_matches_sequential_totals(spark, scale):
    lf = read_table(spark, os.path.join(os.environ["TEST_DATA_DIR"], scale), "linescore_feed")
    got = {(r.file_seq, r.row_idx): (r.battingteam_score, r.battingteam_score_diff)
           for r in running_score(lf).collect()}
    assert got == running_scores(_rows(lf))


@pytest.mark.parametrize("block_rows", [1, 7, 1000])
def test_block_numbering_equals_file_numbering(spark, block_rows):
    tables_dir = os.path.join(os.environ["TEST_DATA_DIR"], "odd")
    rf = read_table(spark, tables_dir, "runner_feed")
    assert sorted(feed_runs(rf, block_rows=block_rows).collect()) == sorted(feed_runs(rf).collect())
    assert sorted(fold_runner_segments(rf, block_rows=block_rows).collect()) == sorted(
        fold_runner_segments(rf).collect())
    lf = read_table(spark, tables_dir, "linescore_feed")
    assert sorted(running_score(lf, block_rows=block_rows).collect()) == sorted(running_score(lf).collect())


def test_previous_row_across_blocks_and_gaps(spark):
    rows = [(1, i, f"g{i // 3}") for i in (0, 1, 2, 5, 6, 11)] + [(2, 4, None), (2, 9, "g9")]
    df = spark.createDataFrame(rows, "file_seq long, row_idx long, gamePk string")
    for block_rows in (1, 2, 4, 100):
        found = with_previous_row(df, ["row_idx", "gamePk"], block_rows).orderBy("file_seq", "row_idx").collect()
        before = [None if r.previous_row is None else tuple(r.previous_row) for r in found]
        assert before == [None, *((i, g) for _, i, g in rows[:5]), None, (4, None)]


def test_run_differential_trend_in_short_stretches(spark):
    game = read_table(spark, os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01"), "game")
    whole = team_run_differential_trend(game, stretch=10**9)
    assert rows_of(team_run_differential_trend(game, stretch=10).collect()) == rows_of(whole.collect())
