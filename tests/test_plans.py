"""Plan shape: no pairing of whole tables, no Python after ingestion, one shuffle for the fold."""

import re

import pytest

from ballpark import jobs
from ballpark.plans.loads import merge_runner_plays
from ballpark.sources.tables import read_table

JVM_ONLY = [
    "top_teams_by_wins", "stolen_base_leaders", "extra_bases_taken", "largest_comeback",
    "most_comeback_wins", "most_aggressive_runners", "game_deficits", "team_standings",
    "team_game_log", "lead_changes_per_game", "runner_baserunning_summary", "canonical_runner_names",
    "latest_game_versions", "first_arrival_linescores", "feed_runs", "half_inning_running_score",
    "runner_segment_fold", "feed_type_violations", "inning_sequence_violations",
    "file_acceptance_report", "duplicate_key_violations", "ignored_same_date_corrections",
    "runs_per_half_inning_distribution",
]


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", JVM_ONLY)
def test_no_cartesian_or_python(spark, sf001, name):
    plan = _plan(getattr(jobs, name)(spark, sf001))
    for bad in ("CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython", "ArrowEvalPython",
                "MapInPandas", "FlatMapGroupsInPandas"):
        assert bad not in plan, bad


@pytest.mark.parametrize("name, joins", [("half_inning_running_score", set()), ("runner_segment_fold", {"SortMergeJoin"})])
def test_feed_rows_are_never_broadcast(spark, sf001, name, joins):
    plan = _plan(getattr(jobs, name)(spark, sf001))
    assert set(re.findall(r"\w+Join\b", plan)) == joins and "BroadcastExchange" not in plan


def test_running_score_shuffles_once(spark, sf001):
    assert _plan(jobs.half_inning_running_score(spark, sf001)).count("Exchange hashpartitioning") == 1


def test_folded_runs_are_merged_where_they_lie(spark, sf001):
    feed, stored = read_table(spark, sf001, "runner_feed"), read_table(spark, sf001, "runner_play")
    plan = _plan(merge_runner_plays(stored, feed, only_new=True))
    # The feed rows are shuffled once, the stored keys once; neither is broadcast.
    assert plan.count("Exchange hashpartitioning") == 2 and "BroadcastExchange" not in plan


def test_filters_reach_the_scan(spark, sf001):
    plan = _plan(jobs.stolen_base_leaders(spark, sf001))
    assert "PushedFilters: [In(eventtype" in plan or "PushedFilters: [IsNotNull(eventtype), In(eventtype" in plan


def test_the_gate_reads_each_feed_once(spark, sf001):
    plan = _plan(jobs.file_acceptance_report(spark, sf001))
    scans = [line for line in plan.splitlines() if "FileScan" in line]
    # Linescores are read again for the last row of each block.
    assert {t: sum(f"/{t}.parquet" in line for line in scans) for t in ("game_feed", "linescore_feed", "runner_feed")} == {
        "game_feed": 1, "linescore_feed": 2, "runner_feed": 1,
    }
