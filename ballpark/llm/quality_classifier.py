"""Text quality from positive and unlabelled examples.

Trusted good documents are the only labels used.  Everything else is web text
of unknown quality, a mixture of good and bad.  The classifier minimises the
non-negative unbiased risk of that setting (Kiryo et al., 2017):

    prior * loss(positives as 1) + max(0, loss(unlabelled as 0) - prior * loss(positives as 0))

``prior``, the share of good documents in the web text, is estimated from the
same two samples by the best-bin estimate (Garg et al., 2021): the smallest
ratio of unlabelled to positive documents above a threshold of a classifier
that tells the two samples apart.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from operator import eq

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ballpark.llm.shared import fold, share

#: Byte classes whose shares describe a text.
CLASSES = ("lower", "upper", "digit", "space", "line", "stop", "bang", "bar", "symbol", "other")
_CLASS_BYTES = {
    "lower": bytes(range(97, 123)) + bytes(range(128, 256)),
    "upper": bytes(range(65, 91)),
    "digit": b"0123456789",
    "space": b" \t",
    "line": b"\n\r",
    "stop": b".,;:?'\"()-",
    "bang": b"!",
    "bar": b"|",
    "symbol": b"*#$%&@^~=+<>{}[]_\\/`",
}
_CLASS_OF = np.full(256, CLASSES.index("other"), np.uint8)
for _name, _bytes in _CLASS_BYTES.items():
    _CLASS_OF[list(_bytes)] = CLASSES.index(_name)


def text_features(text: str | None) -> list[float]:
    """Shares of byte classes, size, word length, distinct words and repeated neighbours of one whole text."""
    raw = (text or "").encode("utf-8", "replace")
    counts = np.zeros(len(CLASSES))
    for at in range(0, len(raw), 1 << 22):
        counts += np.bincount(_CLASS_OF[np.frombuffer(raw, np.uint8, min(1 << 22, len(raw) - at), at)], minlength=len(CLASSES))
    words = raw.lower().split()
    n = max(1, len(words))
    return [
        *np.sqrt(counts / max(1, len(raw))),
        np.log1p(len(words)),
        np.log1p(len(raw) / n),
        len(set(words)) / n,
        np.sqrt(sum(map(eq, words, words[1:])) / n),
    ]


@dataclass
class Network:
    """One hidden layer over standardised features; returns log-odds."""

    mean: np.ndarray
    scale: np.ndarray
    weights: list[np.ndarray]

    def __call__(self, x: np.ndarray) -> np.ndarray:
        w1, b1, w2, b2 = self.weights
        z = np.clip((x - self.mean) / self.scale, -6, 6)
        return np.tanh(z @ w1 + b1) @ w2 + b2[0]


def _sigmoid(g: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(g, -500, 500)))


def fit_network(pos: np.ndarray, unl: np.ndarray, prior: float | None, steps: int = 600, hidden: int = 16) -> Network:
    """Fit on positives and unlabelled rows; without a ``prior``, just tell the two samples apart."""
    both = np.vstack([pos, unl])
    net = Network(both.mean(0), both.std(0) + 1e-3, [])
    x = np.clip((both - net.mean) / net.scale, -6, 6)
    rng = np.random.default_rng(0)
    w = [rng.normal(0, 0.4, (x.shape[1], hidden)), np.zeros(hidden), rng.normal(0, 0.1, hidden), np.zeros(1)]
    m, v = [np.zeros_like(p) for p in w], [np.zeros_like(p) for p in w]
    n_pos, n_unl = len(pos), len(unl)
    for step in range(1, steps + 1):
        h = np.tanh(x @ w[0] + w[1])
        g = h @ w[2] + w[3][0]
        p = _sigmoid(g)
        # Gradients of the logistic loss by log-odds: p - 1 for label 1, p for label 0.
        d = np.empty(len(x))
        if prior is None:
            d[:n_pos], d[n_pos:] = (p[:n_pos] - 1) / n_pos, p[n_pos:] / n_unl
        else:
            as_bad = np.logaddexp(0, g)
            negative_risk = as_bad[n_pos:].mean() - prior * as_bad[:n_pos].mean()
            sign = 1.0 if negative_risk >= 0 else -1.0  # below zero the step undoes the overfit instead
            d[:n_pos] = ((p[:n_pos] - 1) * prior * (sign > 0) - sign * prior * p[:n_pos]) / n_pos
            d[n_pos:] = sign * p[n_pos:] / n_unl
        back = np.outer(d, w[2]) * (1 - h * h)
        grads = [x.T @ back + 1e-4 * w[0], back.sum(0), h.T @ d + 1e-4 * w[2], np.array([d.sum()])]
        for i, q in enumerate(grads):
            m[i] = 0.9 * m[i] + 0.1 * q
            v[i] = 0.999 * v[i] + 0.001 * q * q
            w[i] = w[i] - 0.02 * (m[i] / (1 - 0.9**step)) / (np.sqrt(v[i] / (1 - 0.999**step)) + 1e-8)
    net.weights = w
    return net


def estimate_prior(pos: np.ndarray, unl: np.ndarray) -> float:
    """Share of positives in the unlabelled rows: fitted on the even rows, measured on the odd ones."""
    net = fit_network(pos[::2], unl[::2], None)
    p, u = np.sort(net(pos[1::2])), np.sort(net(unl[1::2]))
    cuts = p[: max(1, len(p) - 1)]
    above_p = 1 - np.searchsorted(p, cuts, "left") / len(p)
    above_u = 1 - np.searchsorted(u, cuts, "left") / len(u)
    slack = np.sqrt(np.log(40) / 2 / len(p)) + np.sqrt(np.log(40) / 2 / len(u))
    best = np.argmin((above_u + slack) / above_p)
    return float(np.clip(above_u[best] / above_p[best], 0.05, 0.98))


@dataclass
class QualityModel:
    network: Network | None
    prior: float

    def scores(self, texts: pd.Series) -> np.ndarray:
        if self.network is None or not len(texts):
            return np.full(len(texts), self.prior)
        return _sigmoid(self.network(np.array([text_features(t) for t in texts])))


def train_quality_model(docs: DataFrame, labels: DataFrame, max_rows: int = 20_000) -> QualityModel:
    """Learn from the good documents of ``labels`` (doc_id, quality) and from unlabelled ``docs`` (doc_id, text).

    Only documents whose fold is not 1 take part.  ``max_rows`` bounds each of
    the two samples; hashes of the ids choose them, so any partitioning gives
    the same model.  With fewer than four good documents there is nothing to
    learn: every text then scores 1.
    """
    good = labels.where((F.col("quality") == 1) & (fold(F.col("doc_id")) != 1)).select(F.col("doc_id").alias("good_id")).distinct()
    n_good, n_docs = good.count(), docs.count()
    if n_good < 4 or not n_docs:
        return QualityModel(None, 1.0)
    # At most about max_rows ids, so this side is small enough to broadcast whatever the size of labels.
    good = F.broadcast(good.where(share(F.col("good_id"), min(1.0, max_rows / n_good))))
    sample = docs.select("doc_id", "text").where(fold(F.col("doc_id")) != 1)
    sample = sample.join(good, F.col("doc_id") == F.col("good_id"), "left").select(
        "doc_id", "text", F.col("good_id").isNotNull().alias("good"), share(F.col("doc_id"), min(1.0, max_rows / n_docs)).alias("web")
    )

    def features(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for b in batches:
            yield pd.DataFrame({"doc_id": b["doc_id"], "good": b["good"], "web": b["web"], "x": [text_features(t) for t in b["text"]]})

    rows = sample.where("good or web").mapInPandas(features, "doc_id long, good boolean, web boolean, x array<double>").toPandas()
    rows = rows.sort_values("doc_id", ignore_index=True)
    pos = np.array(rows.loc[rows["good"], "x"].tolist())
    unl = np.array(rows.loc[rows["web"], "x"].tolist())
    if len(pos) < 4 or len(unl) < 4:
        return QualityModel(None, 1.0)
    prior = estimate_prior(pos, unl)
    return QualityModel(fit_network(pos, unl, prior), prior)


def quality_score(model: QualityModel, text: Column) -> Column:
    """Chance that the whole text is good, 0 to 1; null counts as empty, and empty texts are scored too."""

    @F.pandas_udf("double")
    def score(texts: pd.Series) -> pd.Series:
        return pd.Series(model.scores(texts))

    return score(text)


def quality_scores(docs: DataFrame, labels: DataFrame, max_rows: int = 20_000) -> DataFrame:
    """Score every document: ``doc_id, held_out, score, predicted``.

    One row per input row, also for null or empty texts, repeated rows and
    very long ones; other columns of either table are ignored.
    """
    model = train_quality_model(docs, labels, max_rows)
    return docs.select(
        "doc_id", (fold(F.col("doc_id")) == 1).alias("held_out"), quality_score(model, F.col("text")).alias("score")
    ).withColumn("predicted", (F.col("score") >= 0.5).cast("int"))


def keep_good_documents(docs: DataFrame, labels: DataFrame, max_rows: int = 20_000) -> DataFrame:
    """The documents that the classifier accepts (score of at least 0.5), with all their columns."""
    model = train_quality_model(docs, labels, max_rows)
    return docs.where(quality_score(model, F.col("text")) >= 0.5)
