"""Loads: gating, version rules, idempotence and resuming."""

import os
import uuid

from pyspark.sql import functions as F

from ballpark import jobs
from ballpark.operators import quality
from ballpark.plans import archive, loads
from ballpark.schemas import GAME_COLUMNS, GAME_FEED_SCHEMA, GAME_SCHEMA
from ballpark.sources.tables import read_table, shared_dir
from helpers import rows_of
from sequential import by_file, to_int


def _dir(spark, name):
    return f"{shared_dir(spark)}/tests/{name}-{uuid.uuid4().hex[:8]}"


def _feeds(spark, tables_dir):
    return [read_table(spark, tables_dir, n) for n in ("feed_files", "game_feed", "linescore_feed", "runner_feed")]


def test_games_gate_and_latest_version_rule(spark, sf001):
    ff, gf, _, _ = _feeds(spark, sf001)
    table, report = loads.load_games(ff, gf)
    rep = {r.file_seq: r for r in report.collect()}
    members = {r.file_seq for r in ff.collect() if r.member_name.endswith("games.csv")}
    assert set(rep) == members
    statuses = [rep[s].status for s in sorted(rep)]
    # loaded*, then at most one rejected, then not_reached*
    first_bad = next((i for i, s in enumerate(statuses) if s != "loaded"), len(statuses))
    assert all(s == "loaded" for s in statuses[:first_bad])
    if first_bad < len(statuses):
        assert statuses[first_bad] == "rejected"
        assert all(s == "not_reached" for s in statuses[first_bad + 1:])
    # Brute force: walk loaded files in order and apply the version rule.
    loaded = {s for s, r in rep.items() if r.status == "loaded"}
    typed = {(r.file_seq, r.row_idx): r.asDict() for r in loads.typed_game_rows(gf).collect()}
    winners = {}
    for seq, rows in by_file([r.asDict() for r in gf.collect() if r.file_seq in loaded]):
        for raw in rows:
            row = typed[(seq, raw["row_idx"])]
            cur = winners.get(row["gamepk"])
            if cur is None:
                winners[row["gamepk"]] = row
            elif cur["gamedate"] is not None and row["gamedate"] is not None and row["gamedate"] > cur["gamedate"]:
                winners[row["gamepk"]] = row
    expected = rows_of([tuple(w[c] for c in GAME_COLUMNS) for w in winners.values()])
    assert rows_of(table.collect()) == expected


def test_latest_version_keeps_first_null_dated_row(spark):
    # Invented versions of one game: the first has no date, later ones do.
    rows = [
        (1, 0, "5", None, None, None, "R", None, None, None, "A", None, None, "B", None, None, None, None),
        (1, 1, "5", "2031-06-01 10:00:00", None, None, "R", None, None, None, "A2", "3", None, "B", "1",
         None, None, None),
        (2, 0, "6", "2031-06-01T10:00:00Z", None, None, "R", None, None, None, "C", "1", None, "D", "2",
         None, None, None),
        (2, 1, "6", "2031-06-01 10:00:00", None, None, "R", None, None, None, "C2", "9", None, "D", "9",
         None, None, None),
        (3, 0, "6", None, None, None, "R", None, None, None, "C3", "7", None, "D", "7", None, None, None),
        (3, 1, "6", "2031-06-02 10:00:00", None, None, "S", None, None, None, "C4", "0", None, "D", "0",
         None, None, None),
    ]
    gf = spark.createDataFrame(rows, GAME_FEED_SCHEMA)
    got = {r.gamepk: r for r in loads.latest_game_versions(gf).collect()}
    assert got[5].awayteamname == "A" and got[5].gamedate is None
    assert got[6].awayteamname == "C4" and got[6].gametype == "S"


def test_merge_keeps_stored_rows_on_equal_dates(spark):
    # Made-up stored game and feed versions.
    stored = spark.createDataFrame(
        [(6, None, None, None, "R", None, None, None, "stored", 1, None, "D", 2, None, None, None)],
        GAME_SCHEMA,
    ).withColumn("gamedate", F.lit("2031-06-01 10:00:00").cast("timestamp_ntz"))
    stored = stored.select(*GAME_COLUMNS)
    batch = loads.typed_game_rows(spark.createDataFrame([
        (1, 0, "6", "2031-06-01 10:00:00", None, None, "R", None, None, None, "same-date", "5", None,
         "D", "5", None, None, None),
        (1, 1, "7", "2031-06-01 10:00:00", None, None, "R", None, None, None, "new", "5", None,
         "D", "5", None, None, None),
    ], GAME_FEED_SCHEMA))
    from ballpark.operators.versions import upsert_latest

    got = {r.gamepk: r.awayteamname for r in upsert_latest(stored, batch, ["gamepk"], "gamedate", GAME_COLUMNS).collect()}
    assert got == {6: "stored", 7: "new"}


def test_linescores_keep_first_arrival_and_per_file_scores(spark, sf001):
    ff, _, lf, _ = _feeds(spark, sf001)
    table, report = loads.load_linescores(ff, lf)
    loaded = {r.file_seq for r in report.collect() if r.status == "loaded"}
    from sequential import running_scores

    raw = [r.asDict() for r in lf.collect() if r.file_seq in loaded]
    scores = running_scores(raw)
    first = {}
    for seq, rows in by_file(raw):
        for r in rows:
            key = (to_int(r["gamePk"], 64), to_int(r["inning"]), to_int(r["half"]))
            if key not in first:
                first[key] = scores[(seq, r["row_idx"])] + (to_int(r["runs"]),)
    got = {(r.gamepk, r.inning, r.half): (r.battingteam_score, r.battingteam_score_diff, r.runs)
           for r in table.collect()}
    assert got == first


def test_reloading_changes_nothing(spark, sf001):
    ff, gf, lf, rf = _feeds(spark, sf001)
    once = {}
    for name, fn in (("game", loads.load_games), ("linescore", loads.load_linescores),
                     ("runner_play", loads.load_runner_plays)):
        feed = {"game": gf, "linescore": lf, "runner_play": rf}[name]
        first, _ = fn(ff, feed)
        second, _ = fn(ff, feed, stored=first)
        assert rows_of(second.collect()) == rows_of(first.collect())
        once[name] = first


def test_archive_in_bounded_runs_equals_one_load(spark):
    feeds = _feeds(spark, os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001"))
    one = _dir(spark, "one")
    report = archive.load_archive(spark, *feeds, one)
    runs_dir = _dir(spark, "runs")
    from ballpark.sources.store import open_store

    def state():
        return [open_store(spark, f"{runs_dir}/{t}").commit for t in ("game", "linescore", "runner_play")]

    runs = 0
    while True:
        before = state()
        archive.load_archive(spark, *feeds, runs_dir, files_per_commit=1, max_commits=2)
        runs += 1
        if state() == before:
            break
    assert runs > 2
    a, b = archive.loaded_tables(spark, one), archive.loaded_tables(spark, runs_dir)
    for t in a:
        assert rows_of(a[t].collect()) == rows_of(b[t].collect()), t
    # A finished load started again commits nothing new.
    before = archive.loaded_tables(spark, runs_dir)
    archive.load_archive(spark, *feeds, runs_dir, files_per_commit=1)
    after = archive.loaded_tables(spark, runs_dir)
    for t in before:
        assert rows_of(before[t].collect()) == rows_of(after[t].collect())
    # Each written table equals its own feed's load.
    ff, gf, lf, rf = feeds
    assert rows_of(a["game"].collect()) == rows_of(loads.load_games(ff, gf)[0].collect())
    assert rows_of(a["runner_play"].collect()) == rows_of(loads.load_runner_plays(ff, rf)[0].collect())
    assert report.count() == quality.file_acceptance_report(ff, gf, lf, rf).count()


def test_append_to_stored_keeps_stored_values(spark, sf001):
    stored = read_table(spark, sf001, "linescore")
    out = jobs.append_linescores_to_table(spark, sf001)
    key = ["gamepk", "inning", "half"]
    assert out.groupBy(*key).count().where("count > 1").count() == 0
    kept = out.join(stored, key, "left_semi")
    assert rows_of(kept.collect()) == rows_of(stored.dropDuplicates(key).collect())


def test_stored_keys_are_never_broadcast(spark, sf001):
    stored, feed = read_table(spark, sf001, "linescore"), read_table(spark, sf001, "linescore_feed")
    plan = loads.merge_linescores(stored, feed, only_new=True)._jdf.queryExecution().executedPlan().toString()
    assert "SortMergeJoin" in plan and "BroadcastExchange" not in plan


def test_loads_do_not_depend_on_the_block_size(spark, monkeypatch):
    feeds = _feeds(spark, os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01"))
    plain_dir, blocked_dir = _dir(spark, "plain"), _dir(spark, "blocked")
    archive.load_archive(spark, *feeds, plain_dir)
    monkeypatch.setattr(archive, "BLOCK_ROWS", 5)
    archive.load_archive(spark, *feeds, blocked_dir)
    a, b = archive.loaded_tables(spark, plain_dir), archive.loaded_tables(spark, blocked_dir)
    for t in a:
        assert rows_of(a[t].collect()) == rows_of(b[t].collect()), t


def test_a_resumed_load_needs_no_more_runs_for_more_files(spark, sf001, monkeypatch):
    sizes = []
    monkeypatch.setattr(archive, "load_archive", lambda *feeds, files_per_commit, max_commits: sizes.append(files_per_commit))
    for least in (1, 8):
        jobs.load_archive_in_runs(spark, sf001, files_per_commit=least)
    files = read_table(spark, sf001, "feed_files").count()
    assert files > 12 and sizes == [-(-files // 12), 8]
