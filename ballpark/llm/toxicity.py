"""Toxicity of texts from a weighted lexicon.

Texts are folded first: case, accents, look-alike letters of other scripts and
digits or signs standing for letters all come to one plain spelling, so
``1d10t`` and ``idiot`` match alike.  An Aho-Corasick automaton then finds every
lexicon entry that starts a word, in one pass over the whole text.  Matches
inside an exception phrase do not count.  The summed weights are normalised by
the number of words and turned into a probability.

Entries, weights and exceptions are learned from labelled documents: word
beginnings that are far more frequent in toxic texts than in clean ones, each
found after many different words and in texts that better entries hardly explain.  Exceptions are two-word
phrases around a match that clean texts use and toxic ones hardly do.
"""

from __future__ import annotations

import re
import unicodedata
from collections import Counter
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, field

import ahocorasick
import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ballpark.llm.shared import share, written

#: Cyrillic and Greek letters, and the Latin letters they look like.
_LOOKALIKES = str.maketrans(
    "авекмнорстухіјѕԁԛԝһӏ" + "αβγεηικνορτυχω",
    "abekmhopctyxijsdqwhl" + "abyenikvoptuxw",
)
#: Digits and signs, and the letters they stand for inside words.
_STAND_INS = str.maketrans("0134578@$!|", "oieastbasii")
_STAND_IN_RUN = re.compile(r"[0134578@$!|]+(?=[^\W\d_])")
_ACCENTS = re.compile("[\u0300-\u036f]+")
_BETWEEN_WORDS = re.compile(r"[\W_]+")
#: ``1`` stands for both i and l, so the folded alphabet has one letter for the two.
_ONE_LETTER = str.maketrans("l", "i")


def folded(text: str | None) -> str:
    """The words of a text in plain spelling, each with a space on either side; a lone space if there are none."""
    text = (text or "").lower()
    if not text.isascii():
        text = _ACCENTS.sub("", unicodedata.normalize("NFKD", text)).translate(_LOOKALIKES)
    text = _STAND_IN_RUN.sub(lambda m: m[0].translate(_STAND_INS), text)
    return f" {_BETWEEN_WORDS.sub(' ', text.translate(_ONE_LETTER)).strip()} ".replace("  ", " ")


@dataclass
class Lexicon:
    """Entries with weights, exception phrases, and the calibration of the normalised sum.

    An entry is a folded word beginning with a space before it, or a whole word
    with a space on either side; exceptions are folded phrases of whole words.
    """

    weights: dict[str, float]
    exceptions: frozenset[str] = frozenset()
    intercept: float = -3.0
    slope: float = 1.0
    _automaton: object = field(default=None, repr=False)

    def __getstate__(self) -> dict:
        return self.__dict__ | {"_automaton": None}

    @property
    def automaton(self) -> ahocorasick.Automaton:
        """Built where it is first used, as tasks receive the plain lexicon."""
        if self._automaton is None:
            self._automaton = ahocorasick.Automaton()
            for entry in self.weights.keys() | self.exceptions:
                self._automaton.add_word(entry, (len(entry), self.weights.get(entry), entry in self.exceptions))
            self._automaton.make_automaton()
        return self._automaton

    def matches(self, words: str) -> list[tuple[int, str]]:
        """Start and entry of each match in a folded text, the heaviest per word, outside exception phrases."""
        best: dict[int, str] = {}
        excused = []
        if self.weights:
            for end, (length, weight, excuses) in self.automaton.iter(words):
                start = end - length + 1
                if excuses:
                    excused.append((start, end))
                if weight is not None and (start not in best or weight > self.weights[best[start]]):
                    best[start] = words[start : end + 1]
        for start, end in excused:
            for at in [at for at in best if start <= at < end]:
                del best[at]
        return sorted(best.items())

    def entries(self, text: str | None) -> set[tuple[str, str]]:
        """Every entry in a text, overlapping ones too, with the word before its first match."""
        words, found = folded(text), {}
        if self.weights:
            for end, (length, _, _) in self.automaton.iter(words):
                start = end - length + 1
                found.setdefault(words[start : end + 1], words[words.rfind(" ", 0, start) + 1 : start])
        return set(found.items())

    def counted_entries(self, text: str | None) -> set[str]:
        """The entries that count in a text."""
        return {entry for _, entry in self.matches(folded(text))}

    def density(self, text: str | None) -> float:
        """Logarithm of the weights per 1,000 words; 0 without a match."""
        words = folded(text)
        total = sum(self.weights[entry] for _, entry in self.matches(words))
        return float(np.log1p(1000 * total / max(1, words.count(" ") - 1)))

    def probability(self, density: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(self.intercept + self.slope * density, -500, 500)))


def word_beginnings(text: str | None, shortest: int = 3, longest: int = 8) -> set[str]:
    """Possible entries of a text: the beginnings of its words, and its whole words."""
    found = set()
    for word in set(folded(text).split()):
        found.add(f" {word} ")
        found.update(f" {word[:n]}" for n in range(shortest, min(longest, len(word)) + 1))
    return found


def _counted(sample: DataFrame, terms_of, limit: int = 500_000) -> DataFrame:
    """How many toxic and clean texts have each term, added up inside tasks first: ``term, toxic, clean``."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        clean, toxic = Counter(), Counter()
        for b in batches:
            for is_toxic, text in zip(b.column(0).to_pylist(), b.column(1).to_pylist()):
                (toxic if is_toxic else clean).update(terms_of(text))
                if len(clean) + len(toxic) > limit:
                    yield counted(clean, toxic)
                    clean, toxic = Counter(), Counter()
        yield counted(clean, toxic)

    def counted(clean: Counter, toxic: Counter) -> pa.RecordBatch:
        terms = list(clean.keys() | toxic.keys())
        columns = [pa.array(terms, pa.string()), pa.array([toxic[t] for t in terms], pa.int64()), pa.array([clean[t] for t in terms], pa.int64())]
        return pa.RecordBatch.from_arrays(columns, ["term", "toxic", "clean"])

    counts = sample.select("toxic", "text").mapInArrow(count, "term string, toxic long, clean long")
    return counts.groupBy("term").agg(F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean"))


def _needed(texts: Iterable[list[tuple[str, str]]], weights: dict[str, float], least: int, enough: int = 5) -> dict[str, float]:
    """The entries worth keeping, from the entries of each toxic text and the words before them.

    An entry must follow ``least`` different words, so that copies of one text
    make none.  The entry with the largest weight times texts goes first; only texts that hold fewer
    than ``enough`` chosen ones count, ``least`` of them at least.  On equal terms a word
    beginning goes before the whole word and a longer beginning before a
    shorter one; beginnings of one another are not both kept.
    """
    texts = list(texts)
    contexts = {}
    for found in texts:
        for term, before in found:
            contexts.setdefault(term, set()).add(before)
    open_texts = [({t for t, _ in found if len(contexts[t]) >= least}, 0) for found in texts]
    chosen = {}
    while gains := Counter(t for terms, _ in open_texts for t in terms):
        term = max(gains, key=lambda t: (gains[t] >= least, round(gains[t] * weights[t], 6), not t.endswith(" "), len(t), t))
        if gains[term] < least:
            break
        chosen[term] = weights[term]
        related = {t for t in gains if t.startswith(term) or term.startswith(t.rstrip())}
        open_texts = [(terms - related, n + (term in terms)) for terms, n in open_texts]
        open_texts = [(terms, n) for terms, n in open_texts if terms and n < enough]
    return chosen


def _calibrated(lexicon: Lexicon, rows: list[tuple[float, bool, int]]) -> Lexicon:
    """Fit a logistic curve to the densities of labelled texts, given as (density, toxic, texts)."""
    x = np.array([[1.0, r[0]] for r in rows])
    y, n = np.array([r[1] for r in rows], float), np.array([r[2] for r in rows], float)
    w = np.zeros(2)
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        # A little shrinkage keeps the fit finite when the density tells the labels apart without error.
        w += np.linalg.solve((x * (n * p * (1 - p))[:, None]).T @ x + 0.1 * np.eye(2), x.T @ (n * (y - p)) - 0.1 * w)
    lexicon.intercept, lexicon.slope = float(w[0]), max(0.0, float(w[1]))
    return lexicon


def train_lexicon(docs: DataFrame, labels: DataFrame, max_rows: int = 30_000, least_texts: int = 8, least_weight: float = 3.0, first_weight: float = 2.0) -> Lexicon:
    """Learn a lexicon from ``docs`` (doc_id, text) and ``labels`` (doc_id, toxic).

    Only documents outside :func:`held_out` take part, ``max_rows`` labelled ones
    at most, chosen by hashes of their ids.  An entry occurs in ``least_texts`` toxic texts
    or more.  It is ``exp(first_weight)`` times as frequent in toxic texts as in clean ones,
    and ``exp(least_weight)`` times once the exception phrases are left out.
    Of contradicting labels of one document, toxic wins.
    """
    known = labels.where(F.col("toxic").isNotNull() & ~held_out(F.col("doc_id")))
    known = known.groupBy(F.col("doc_id").alias("labelled_id")).agg((F.max("toxic") > 0).alias("toxic"))
    n_known = known.count()
    if not n_known:
        return Lexicon({})
    # At most about max_rows ids, so this side is small enough to broadcast whatever the size of labels.
    known = F.broadcast(known.where(share(F.col("labelled_id"), min(1.0, max_rows / n_known))))
    sample = written(docs.select("doc_id", "text").join(known, F.col("doc_id") == F.col("labelled_id")).select("toxic", "text"), "toxicity-sample")
    sizes = {r["toxic"]: r["count"] for r in sample.groupBy("toxic").count().collect()}
    n_toxic, n_clean = sizes.get(True, 0), sizes.get(False, 0)
    if not n_toxic or not n_clean:
        return Lexicon({}, intercept=30.0 if n_toxic else -30.0)

    weight = F.log((F.col("toxic") + 0.5) / (n_toxic + 1)) - F.log((F.col("clean") + 0.5) / (n_clean + 1))
    frequent = _counted(sample, word_beginnings).where(F.col("toxic") >= least_texts)
    weights = {r["term"]: r["weight"] for r in frequent.select("term", weight.alias("weight")).where(F.col("weight") >= first_weight).collect()}
    candidates = Lexicon(weights)

    @F.pandas_udf("array<struct<term string, before string>>")
    def entries(texts: pd.Series) -> pd.Series:
        return texts.map(lambda t: [{"term": e, "before": before} for e, before in sorted(candidates.entries(t))])

    toxic = sample.where("toxic").select(entries("text").alias("found")).where(F.size("found") > 0).distinct().collect()
    lexicon = Lexicon(_needed((r["found"] for r in toxic), weights, least_texts))

    phrases = _counted(sample, lambda text: phrases_around_matches(lexicon, text))
    clean_phrases = phrases.where((weight < 0) & (F.col("clean") >= 3)).select("term").collect()
    lexicon = Lexicon(lexicon.weights, frozenset(r["term"] for r in clean_phrases))
    counts = _counted(sample, lexicon.counted_entries).select("term", weight.alias("weight")).where(F.col("weight") >= least_weight)
    lexicon = Lexicon({r["term"]: r["weight"] for r in counts.collect()}, lexicon.exceptions)

    @F.pandas_udf("double")
    def density(texts: pd.Series) -> pd.Series:
        return texts.map(lexicon.density).round(2)

    rows = sample.groupBy(density("text").alias("density"), "toxic").count().collect()
    return _calibrated(lexicon, [tuple(r) for r in sorted(rows)])


def phrases_around_matches(lexicon: Lexicon, text: str | None) -> set[str]:
    """Each matched word with the word before it, and with the word after it."""
    words = folded(text)
    found = set()
    for start, _ in lexicon.matches(words):
        end = words.index(" ", start + 1)
        if start:
            found.add(words[words.rindex(" ", 0, start) : end + 1])
        if end + 1 < len(words):
            found.add(words[start : words.index(" ", end + 1) + 1])
    return found


def held_out(doc_id: Column) -> Column:
    """True for the quarter of the documents that never train the lexicon; false for a null id."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % 4 == 2, F.lit(False))


def toxicity_score(lexicon: Lexicon, text: Column) -> Column:
    """Chance that the whole text is toxic, 0 to 1."""

    @F.pandas_udf("double")
    def score(texts: pd.Series) -> pd.Series:
        return pd.Series(lexicon.probability(texts.map(lexicon.density).to_numpy(float)))

    return score(text)


def toxicity_scores(docs: DataFrame, labels: DataFrame, threshold: float = 0.3, max_rows: int = 30_000) -> DataFrame:
    """Score every document: ``doc_id, held_out, score, predicted``.

    One row per input row, also for repeated rows and very long texts; null
    texts count as empty and score like any text without a match.  Without toxic
    labels every score is 0, without clean ones 1, without any labels low.
    Other columns of either table are ignored.
    """
    lexicon = train_lexicon(docs, labels, max_rows)
    return docs.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), toxicity_score(lexicon, F.col("text")).alias("score")).withColumn(
        "predicted", (F.col("score") >= threshold).cast("int")
    )
