"""The fold and the running score on random, deliberately disordered feeds."""

import random

import duckdb
import pandas as pd
import pytest

from ballpark.operators.fold import RUNNER_PLAYS_HOME_NORMALIZED_SQL, RUNNER_SEGMENT_FOLD_SQL, fold_runner_segments
from ballpark.operators.scoring import running_score
from ballpark.schemas import LINESCORE_FEED_SCHEMA, RUNNER_FEED_SCHEMA
from sequential import running_scores

BASES = ["", "1B", "2B", "3B", None]
ENDS = ["", "1B", "2B", "3B", "score", None]
OUTS = ["", "1B", "2B", "3B", "4B", None]
FLAGS = ["True", "False", "true", None]
EVENTS = ["single", "double", "home_run", "stolen_base_2b", "wild_pitch", "field_error", "", None]


def _random_runner_rows(seed, n_files=4, rows_per_file=400):
    # Made-up runner segments: random keys repeat so runs split and rejoin.
    rng = random.Random(seed)
    rows = []
    for f in range(n_files):
        for i in range(rows_per_file):
            key = [str(rng.randint(1, 3)), str(rng.randint(0, 3)), str(rng.randint(0, 1)), rng.choice(["7", "8", None])]
            rows.append((f * 10, i, *key, rng.choice(["", "ABCDEF12-3456-7890-abcd-ef1234567890", None]),
                         rng.choice(["A Runner", "A  Runner", None]), rng.choice(BASES), rng.choice(BASES),
                         rng.choice(ENDS), rng.choice(OUTS), rng.choice(FLAGS), None, rng.choice(EVENTS), None,
                         rng.choice(["r1", "r2", "", None]), None, None, None, None, None))
    return rows


@pytest.mark.parametrize("seed", [1, 2, 3])
@pytest.mark.parametrize("normalize_home", [False, True])
def test_fold_on_random_segments(spark, seed, normalize_home):
    rows = _random_runner_rows(seed)
    df = spark.createDataFrame(rows, RUNNER_FEED_SCHEMA).repartition(5)
    got = {(r["file_seq"], r["run_no"]): {k: v for k, v in r.asDict().items() if k not in ("file_seq", "run_no")}
           for r in fold_runner_segments(df, normalize_home).collect()}
    con = duckdb.connect()
    con.register("runner_feed", pd.DataFrame(rows, columns=RUNNER_FEED_SCHEMA.fieldNames(), dtype=object).astype({"file_seq": "int64", "row_idx": "int64"}))
    sql = con.sql(RUNNER_PLAYS_HOME_NORMALIZED_SQL if normalize_home else RUNNER_SEGMENT_FOLD_SQL)
    expected = {}
    for values in sql.fetchall():
        r = dict(zip(sql.columns, values))
        expected[r.pop("file_seq"), r.pop("run_no")] = r
    assert got == expected


@pytest.mark.parametrize("seed", [4, 5])
def test_running_score_on_random_rows(spark, seed):
    # Made-up half-innings with bad halves, empty and malformed runs and games that interleave.
    rng = random.Random(seed)
    rows = []
    for f in range(3):
        for i in range(300):
            rows.append((f, i, rng.choice(["10", "11", " 10", None]), str(rng.randint(1, 9)),
                         rng.choice(["0", "1", "2", "x", None]), "1",
                         rng.choice(["0", "1", "3", "", " 2", "1.5", None]), "0", "0", "0"))
    df = spark.createDataFrame(rows, LINESCORE_FEED_SCHEMA).repartition(4)
    got = {(r.file_seq, r.row_idx): (r.battingteam_score, r.battingteam_score_diff) for r in running_score(df).collect()}
    named = [dict(zip(LINESCORE_FEED_SCHEMA.fieldNames(), r)) for r in rows]
    assert got == running_scores(named)
