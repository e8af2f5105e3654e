"""Whitening, clustering and toxicity, against plain recomputation and on odd rows made up for the tests."""

import hashlib
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from ballpark.llm import subvector_clusters, toxicity, whitening

VECTORS = "vec_id long, embedding array<float>"
NAN, INF = float("nan"), float("inf")


def vectors(spark, rows):
    """Rows with columns whose names the operators use themselves."""
    return spark.createDataFrame(rows, VECTORS).withColumns({c: F.lit("x") for c in ("key", "x", "cluster", "dims", "at", "value")})


def unusable(n):
    return [(n, None), (n + 1, [None] + [0.5] * 5), (n + 2, [NAN] * 6), (n + 3, [INF] + [0.0] * 5), (n + 4, [])]


@pytest.mark.parametrize("spread", [1, 300, 2**40])
def test_cross_products_are_exact(spread):
    rng = np.random.default_rng(spread)
    x = rng.integers(-spread, spread, (131, 5), endpoint=True)
    assert (whitening.cross_products(x) == x.astype(object).T @ x.astype(object)).all()


def test_whitening_matches_numpy(spark):
    rng = np.random.default_rng(1)
    values = (rng.normal(0, 1, (90, 6)) * [3, 2.5, 2, 1, 0.5, 0.1]).astype(np.float32).tolist()
    rows = [(i, v) for i, v in enumerate(values + values[:1] * 40)] + unusable(500)
    got = whitening.whiten(vectors(spark, rows).repartition(5)).orderBy("vec_id", "component").collect()
    assert [(r.vec_id, r.component) for r in got] == [(i, c) for i in range(130) for c in (1, 2, 3, 4)]

    x = np.floor(np.array(values) * 256).astype(np.int64)  # float32 values as doubles
    fit = np.unique(x, axis=0)
    n, sums = len(fit), fit.sum(0)
    spread, axes = np.linalg.eigh(np.cov(fit.T, bias=True))
    for r in got[:360]:
        axis = axes[:, -r.component]
        expected = (x[r.vec_id] - sums / n) @ axis / np.sqrt(spread[-r.component])
        assert r.n == n and r.deviation == int(((n * x[r.vec_id] - sums) ** 2).sum())
        assert abs(abs(r.whitened) - abs(expected)) < 1e-9
        assert abs(r.explained - spread[-r.component] / spread.sum()) < 1e-9 and r.identity_error < 1e-9
    whitened = np.array([r.whitened for r in got[:360]]).reshape(90, 4)
    assert np.allclose(np.cov(whitened.T, bias=True), np.eye(4), atol=1e-9)


@pytest.mark.parametrize("rows", [[], unusable(0), [(1, [0.5, 0.25])] * 3])
def test_whitening_without_variance_gives_no_rows(spark, rows):
    assert whitening.whiten(vectors(spark, rows)).collect() == []


def clustered(rows, k, rounds):
    """The clustering rule on Python integers."""
    kept = [(i, [int(np.floor(1024 * c)) for c in v]) for i, v in rows]
    centroids = [v for _, v in sorted(kept, key=lambda r: (hashlib.sha256(f"3:{r[0]}".encode()).hexdigest(), r[1]))[:k]]
    apart = lambda v, c: sum((a - b) ** 2 for a, b in zip(v, c))
    nearest = lambda v: min(range(len(centroids)), key=lambda c: (apart(v, centroids[c]), c))
    for _ in range(rounds):
        groups = {}
        for _, v in kept:
            groups.setdefault(nearest(v), []).append(v)
        centroids = [[sum(d) // len(groups[c]) for d in zip(*groups[c])] if c in groups else old for c, old in enumerate(centroids)]
    found = [(i, nearest(v), apart(v, centroids[nearest(v)])) for i, v in kept]
    inertia = {c: sum(d for _, own, d in found if own == c) for c in range(k)}
    digest = [hashlib.sha256(",".join(map(str, c)).encode()).hexdigest() for c in centroids]
    return sorted((i, c, d, inertia[c], sum(inertia.values()), digest[c]) for i, c, d in found)


@pytest.mark.parametrize("rounds", [0, 1, 4])
def test_clusters_match_plain_recomputation(spark, rounds):
    rng = random.Random(rounds)
    pool = [[rng.choice([-0.5, -0.01, 0.0, 0.3, 0.7]) for _ in range(6)] for _ in range(25)]
    rows = [(i, rng.choice(pool)) for i in range(120)] + [(7, pool[0])] * 2  # copies, ties and repeated ids
    df = vectors(spark, rows + unusable(900) + [(990, [0.1] * 5), (991, [3e30] * 6)]).repartition(4)
    got = subvector_clusters.cluster_vectors(df, dims=6, k=8, rounds=rounds)
    assert sorted(map(tuple, got.collect())) == clustered([(i, np.array(v, np.float32).tolist()) for i, v in rows], 8, rounds)


def test_clusters_of_few_or_no_vectors(spark):
    assert subvector_clusters.cluster_vectors(vectors(spark, unusable(0)), dims=6).collect() == []
    few = subvector_clusters.cluster_vectors(vectors(spark, [(1, [0.5] * 6), (2, [0.25] * 6)]), dims=6).collect()
    assert sorted((r.vec_id, r.distance) for r in few) == [(1, 0), (2, 0)]


def test_dictionaries_are_lossless_and_join_blocks_of_copies():
    x = np.random.default_rng(0).integers(-9, 9, (50, 8))
    blocks = subvector_clusters.encode_blocks(x)
    assert (np.hstack([sub[codes] for codes, sub in blocks]) == x).all()
    assert len(subvector_clusters.encode_blocks(np.repeat(x[:2], 20, axis=0))) == 1


def labelled_texts():
    """Made-up texts: "grobian" is an insult, disguised now and then; "grobian islands" is a place."""
    rng = random.Random(4)
    word = lambda: "".join(rng.choices("abcdefghkmnoprstu", k=5))
    texts, toxic = [], []
    for i in range(900):
        words = [word() for _ in range(rng.randint(5, 60))]
        if i % 4 == 0:
            words.insert(rng.randint(1, len(words)), rng.choice(["grobian", "Grobian!", "gr0b1an", "grоbіаn"]))
        elif i % 9 == 0:
            words += ["grobian", "islands"]
        texts.append(" ".join(words))
        toxic.append(int(i % 4 == 0))
    return texts, toxic


def test_toxicity_on_held_out_texts(spark):
    texts, toxic = labelled_texts()
    odd = [None, "", "?!", "x" * 300_000 + " grobian"]
    docs = spark.createDataFrame(list(enumerate(texts + odd)), "doc_id long, text string").withColumn("toxic", F.lit("x"))
    labels = spark.createDataFrame(list(enumerate(toxic)) + [(5000, None)], "doc_id long, toxic int").withColumn("text", F.lit("x"))
    got = {r.doc_id: r for r in toxicity.toxicity_scores(docs, labels).collect()}
    assert len(got) == len(texts) + len(odd)
    held_out = [i for i in range(len(texts)) if got[i].held_out]
    assert 150 < len(held_out) < 300
    assert [got[i].predicted for i in held_out] == [toxic[i] for i in held_out]
    assert [got[i].predicted for i in range(900, 904)] == [0, 0, 0, 1]


def test_toxicity_without_usable_labels(spark):
    docs = spark.createDataFrame([(1, "a b"), (1, "a b"), (None, "c")], "doc_id long, text string")
    for rows, predicted in [([], 0), ([(1, None)], 0), ([(1, 0)], 0), ([(1, 1), (1, 0)], 1)]:
        got = toxicity.toxicity_scores(docs, spark.createDataFrame(rows, "doc_id long, toxic int")).collect()
        assert [r.predicted for r in got] == [predicted] * 3
        assert [r.doc_id for r in got] == [1, 1, None]


def test_folding():
    assert toxicity.folded("1D10T, mör0n") == toxicity.folded(" idiot moron ")
    assert toxicity.folded("in 2024 $$$!") == " in 2024 "
    assert toxicity.folded(None) == " " == toxicity.folded("...")
