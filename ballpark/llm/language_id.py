"""Language identification by prediction by partial matching.

Each language has a tree of byte contexts of up to three symbols.  A context
that was seen n times with d different next symbols gives a symbol seen c times
the chance c / (n + d) and escapes to the next shorter context with the chance
d / (n + d); symbols already ruled out there are excluded (PPM, method C).  The
statistics are frozen after training, so the exact code length of a text under
each language is a sum of table entries.  The shortest code names the language.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ballpark.llm.shared import fold, texts

#: Letters without case, one symbol for digits, one for everything that separates, and the bytes of UTF-8 sequences.
SYMBOLS = 128
_SYMBOL_OF = np.zeros(256, np.int32)
_SYMBOL_OF[97:123] = _SYMBOL_OF[65:91] = np.arange(1, 27)
_SYMBOL_OF[48:58] = 27
_SYMBOL_OF[128:192] = np.arange(28, 92)
_SYMBOL_OF[192:256] = 92 + np.arange(64) % 32
_PAD = b"   "
_WINDOW = 1 << 19


def _contexts(raw: bytes) -> tuple[np.ndarray, np.ndarray]:
    """Of the bytes after the first three: the three symbols before, as one number, and the symbol."""
    s = _SYMBOL_OF[np.frombuffer(raw, np.uint8)]
    return (s[:-3] * SYMBOLS + s[1:-2]) * SYMBOLS + s[2:-1], s[3:]


@dataclass
class LanguageModel:
    """``row_of`` maps three symbols to the row of their longest known context; ``cost`` is in nats, by row, symbol and language."""

    languages: list[str]
    row_of: np.ndarray
    cost: np.ndarray

    def code_lengths(self, raw: list[bytes]) -> np.ndarray:
        """Code length of each whole text under each language."""
        joined = b"".join(x for t in raw for x in (_PAD, t))
        ends = np.cumsum([len(t) + len(_PAD) for t in raw])
        starts = ends - [len(t) for t in raw]
        marks = np.unique(np.concatenate([starts, ends]))
        at_mark, carried = np.zeros((len(marks), len(self.languages))), np.zeros(len(self.languages))
        for a in range(3, len(joined), _WINDOW):
            b = min(a + _WINDOW, len(joined))
            context, symbol = _contexts(joined[a - 3 : b])
            total = np.cumsum(self.cost[self.row_of[context], symbol], axis=0, dtype=np.float64) + carried
            here = slice(*np.searchsorted(marks, [a + 1, b + 1]))
            at_mark[here] = total[marks[here] - a - 1]
            carried = total[-1]
        return at_mark[np.searchsorted(marks, ends)] - at_mark[np.searchsorted(marks, starts)]


def _next(parent: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Chances in longer contexts: seen symbols by count, the rest by escaping to the parent's."""
    n, seen = counts.sum(1, keepdims=True), counts > 0
    d = seen.sum(1, keepdims=True)
    rest = np.where(seen, 0, parent)
    left = rest.sum(1, keepdims=True)
    total = np.where(left > 0, n + d, n)
    return np.where(n == 0, parent, np.where(seen, counts / np.maximum(total, 1), d / np.maximum(total, 1) * rest / np.where(left > 0, left, 1)))


def build_model(grams: pd.DataFrame, max_cells: int = 8_000_000) -> LanguageModel:
    """From counts (lang, gram of four symbols, n); ``max_cells`` bounds the cost table by leaving out rare long contexts."""
    languages = sorted(grams["lang"].unique())
    lang = np.searchsorted(languages, grams["lang"])
    gram, n = grams["gram"].to_numpy(np.int64), grams["n"].to_numpy(float)
    symbol, context = gram % SYMBOLS, gram // SYMBOLS
    known, chances = [np.zeros(1, np.int64)], [np.full((len(languages), 1, SYMBOLS), 1 / SYMBOLS)]
    room = max_cells // (SYMBOLS * max(1, len(languages)))
    for order in range(4):
        suffix = context % SYMBOLS**order
        keys, at = np.unique(suffix, return_inverse=True)
        if len(keys) > room:  # the most frequent contexts
            keep = np.sort(np.argsort(-np.bincount(at, n), kind="stable")[: max(0, room)])
            keys = keys[keep]
        room -= len(keys)
        inside = np.isin(suffix, keys)
        at = np.searchsorted(keys, suffix[inside])
        shorter = keys % SYMBOLS ** max(0, order - 1)
        parent = np.clip(np.searchsorted(known[-1], shorter), 0, max(0, len(known[-1]) - 1))
        own = np.empty((len(languages), len(keys), SYMBOLS))
        for k in range(len(languages)):
            counts = np.zeros((len(keys), SYMBOLS))
            mine = lang[inside] == k
            np.add.at(counts, (at[mine], symbol[inside][mine]), n[inside][mine])
            own[k] = _next(chances[-1][k][parent], counts)
        known.append(keys), chances.append(own)
    row_of, offset = np.zeros(SYMBOLS**3, np.int32), 0
    every = np.arange(SYMBOLS**3)
    for order, keys in enumerate(known[1:]):
        suffix = every % SYMBOLS**order
        at = np.clip(np.searchsorted(keys, suffix), 0, max(0, len(keys) - 1))
        hit = keys[at] == suffix if len(keys) else np.zeros(len(every), bool)
        row_of[hit] = at[hit] + offset
        offset += len(keys)
    cost = -np.log(np.maximum(np.concatenate(chances[1:], axis=1), 1e-12)).transpose(1, 2, 0)
    return LanguageModel(languages, row_of, np.ascontiguousarray(cost, np.float32))


def train_language_model(docs: DataFrame, docs_per_language: int = 1500, max_grams: int = 2_000_000) -> LanguageModel | None:
    """Learn from ``text`` and ``lang`` of documents whose fold is not 1 and whose lang is not null.

    About ``docs_per_language`` documents of each language are read whole;
    hashes of the ids choose them.  The ``max_grams`` most frequent counts are
    kept.  Returns None if there is nothing to learn from.
    """
    known = docs.select("doc_id", "text", "lang").where(F.col("lang").isNotNull() & (fold(F.col("doc_id")) != 1))
    sizes = {r["lang"]: r["count"] for r in known.groupBy("lang").count().orderBy(F.desc("count"), "lang").limit(500).collect()}
    if not sizes:
        return None
    fraction = F.create_map(*(F.lit(x) for k, n in sizes.items() for x in (k, min(1.0, docs_per_language / n))))
    place = F.pmod(F.xxhash64("doc_id", F.lit("share")), F.lit(1_000_000))
    sample = known.where(place < F.element_at(fraction, F.col("lang")) * 1_000_000).select("lang", "text")

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            langs = np.array(b.column(0).to_pylist(), object)
            raw = np.array([*texts(b.column(1)), None], object)[:-1]
            for lang in sorted(set(langs)):
                for at in range(0, len(own := raw[langs == lang]), 200):
                    context, symbol = _contexts(_PAD + _PAD.join(own[at : at + 200]))
                    gram, n = np.unique(context.astype(np.int64) * SYMBOLS + symbol, return_counts=True)
                    yield pa.RecordBatch.from_arrays([pa.array([lang] * len(gram), pa.string()), pa.array(gram), pa.array(n.astype(np.int64))], ["lang", "gram", "n"])

    grams = sample.mapInArrow(count, "lang string, gram long, n long").groupBy("lang", "gram").agg(F.sum("n").alias("n"))
    rows = grams.orderBy(F.desc("n"), "lang", "gram").limit(max_grams).toPandas()
    return build_model(rows.sort_values(["lang", "gram"], ignore_index=True)) if len(rows) else None


def identify_languages(docs: DataFrame, docs_per_language: int = 1500) -> DataFrame:
    """``doc_id, held_out, lang_pred, score`` for every row.

    ``lang_pred`` is a learned language and ``score`` its share of the
    likelihood of the whole text, all languages being equally likely before.
    Null texts and texts without a letter are ``und`` with score 0, and so is
    every text if no language could be learned.
    """
    model = docs.sparkSession.sparkContext.broadcast(train_language_model(docs, docs_per_language))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        m = model.value
        for b in batches:
            names, scores = np.full(len(b), "und", object), np.zeros(len(b))
            lettered = np.flatnonzero(b.column(2).fill_null(False).to_numpy(zero_copy_only=False))
            if m is not None and len(lettered):
                raw = texts(b.column(1))
                cost = m.code_lengths([raw[i] for i in lettered])
                best = cost.argmin(1)
                names[lettered] = np.array(m.languages, object)[best]
                scores[lettered] = 1 / np.exp(np.minimum(cost.min(1, keepdims=True) - cost, 0)).sum(1)
            yield pa.RecordBatch.from_arrays([b.column(0), b.column(3), pa.array(names, pa.string()), pa.array(scores)], ["doc_id", "held_out", "lang_pred", "score"])

    rows = docs.select(F.col("doc_id").cast("long"), "text", F.col("text").rlike(r"\p{L}").alias("lettered"), (fold(F.col("doc_id")) == 1).alias("held_out"))
    return rows.mapInArrow(run, "doc_id long, held_out boolean, lang_pred string, score double")
