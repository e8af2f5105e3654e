"""Exact top-k search by BM25 over an inverted index with block-max pruning.

Each task turns the documents it reads into shards of bounded size: postings by
term and document.  They are stored once, and bounded blocks of queries are taken
past them, so neither documents nor queries are copied on disk.  Neighbouring
documents of a shard form groups, with the highest contribution of each term in
each group.  For a query, the sum of these maxima bounds every score in a group.
The most promising groups are scored first; then only groups whose bound
reaches the k-th best score so far, in this shard or an earlier one, are opened
(WAND on block maxima).  Nothing is approximated: document frequencies and the
average length are those of the whole corpus, so the result is the exact
overall top k.
"""

from __future__ import annotations

import heapq
import itertools
import re
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ballpark.llm.shared import written

GROUP_DOCS = 64
_WORD = re.compile(r"\w+")
_FIRST_GROUPS = 8
# Query blocks pass this many shards in one task at most.
_SHARDS_PER_TASK = 64


class _TermIds(dict):
    """64-bit ids of terms, remembered by a task up to a bounded number."""

    def __missing__(self, term: str) -> int:
        if len(self) > 500_000:
            self.clear()
        self[term] = out = xxhash.xxh64_intdigest(term.encode("utf-8", "surrogatepass")) - (1 << 63)
        return out


def _counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """``id, terms, counts, words`` for batches of id and text, at most 100 texts at a time."""
    ids = _TermIds()
    for b in batches:
        for at in range(0, len(b), 100):
            part = b.slice(at, 100)
            found = [Counter(_WORD.findall((t or "").lower())) for t in part.column(1).to_pylist()]
            ends = pa.array(np.cumsum([0, *map(len, found)]).astype(np.int32))
            terms = pa.array([ids[t] for f in found for t in f], pa.int64())
            counts = pa.array([n for f in found for n in f.values()], pa.int32())
            lists = [pa.ListArray.from_arrays(ends, x) for x in (terms, counts)]
            yield pa.RecordBatch.from_arrays([part.column(0), *lists, pa.array([f.total() for f in found], pa.int64())], ["id", "terms", "counts", "words"])


def _texts(docs: DataFrame) -> DataFrame:
    return docs.select(F.col("doc_id").cast("long").alias("id"), F.col("text").cast("string"))


def term_counts(docs: DataFrame) -> DataFrame:
    """``id, terms, counts, words``: the distinct terms of each whole text, lower-case runs of letters and digits."""
    return _texts(docs).mapInArrow(_counted, "id long, terms array<long>, counts array<int>, words long")


def _flat(table: pa.Table, column: str) -> np.ndarray:
    return table.column(column).combine_chunks().flatten().to_numpy(zero_copy_only=False)


def _sizes(table: pa.Table) -> np.ndarray:
    return table.column("terms").combine_chunks().value_lengths().to_numpy(zero_copy_only=False).astype(np.int64)


def _one_row(values: dict[str, tuple[object, pa.DataType]]) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array([v], t) for v, t in values.values()], [*values])


def _shard(parts: list[pa.RecordBatch]) -> pa.RecordBatch:
    """The inverted index of some documents as one row.

    Documents whose common words have the same smallest id become neighbours, as
    texts of one language or kind do, which keeps the bounds of groups low.
    """
    table = pa.Table.from_batches(parts)
    n, all_terms = len(table), _flat(table, "terms")
    terms, term, df = np.unique(all_terms, return_inverse=True, return_counts=True)
    doc = np.repeat(np.arange(n), _sizes(table))
    common = df[term] * 20 > n
    kind = np.full(n, np.iinfo(np.int64).max)
    np.minimum.at(kind, doc[common], all_terms[common])
    order = np.argsort(kind, kind="stable")
    place = np.empty(n, np.int64)
    place[order] = np.arange(n)
    postings = np.lexsort((place[doc], term))
    return _one_row({
        "ids": (table.column("id").take(pa.array(order)).to_pylist(), pa.list_(pa.int64())),
        "words": (table.column("words").to_numpy()[order], pa.list_(pa.int64())),
        "terms": (terms, pa.list_(pa.int64())),
        "sizes": (df, pa.list_(pa.int64())),
        "docs": (place[doc][postings].astype(np.uint16).tobytes(), pa.binary()),
        "counts": (_flat(table, "counts")[postings].astype(np.uint32).tobytes(), pa.binary()),
    })


def shards(docs: DataFrame, shard_docs: int, shard_postings: int = 4_000_000) -> DataFrame:
    """One row per shard: up to ``shard_docs`` documents, and fewer if they have more than ``shard_postings`` terms."""
    if shard_docs > 1 << 16:
        raise ValueError("a shard holds up to 65,536 documents")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts, n, size = [], 0, 0
        for part in _counted(batches):
            more = len(part.column("terms").flatten())
            if parts and (n + len(part) > shard_docs or size + more > shard_postings):
                yield _shard(parts)
                parts, n, size = [], 0, 0
            parts.append(part)
            n, size = n + len(part), size + more
        if parts:
            yield _shard(parts)

    return _texts(docs).mapInArrow(run, "ids array<long>, words array<long>, terms array<long>, sizes array<long>, docs binary, counts binary")


def _ranges(starts: np.ndarray, counts: np.ndarray) -> np.ndarray:
    return np.repeat(starts - (np.cumsum(counts) - counts), counts) + np.arange(counts.sum())


class ShardIndex:
    """Postings of one shard in groups of neighbouring documents; ``weights`` are the term's share of BM25 without its idf."""

    def __init__(self, terms: np.ndarray, sizes: np.ndarray, docs: np.ndarray, weights: np.ndarray, n_docs: int):
        self.terms, self.docs, self.weights = terms, docs, weights
        self.n_groups = -(-n_docs // GROUP_DOCS)
        group, starts = docs // GROUP_DOCS, np.cumsum(sizes) - sizes
        new = np.r_[True, group[1:] != group[:-1]][: len(docs)]
        new[starts] = True
        first = np.flatnonzero(new)
        self.group, self.at = group[first], first
        self.size = np.diff(np.r_[first, len(docs)])
        self.most = np.maximum.reduceat(weights, first) if len(first) else np.empty(0)
        self.head = np.searchsorted(first, starts)
        self.groups_of = np.diff(np.r_[self.head, len(first)])

    def top(self, terms: np.ndarray, idf: np.ndarray, k: int, least: float = 0.0) -> tuple[np.ndarray, np.ndarray]:
        """Documents with a common term and their scores: all that can be among the k best and reach ``least``."""
        place = np.searchsorted(self.terms, terms)
        known = place < len(self.terms)
        known[known] = self.terms[place[known]] == terms[known]
        place, idf = place[known], idf[known]
        none = np.empty(0, np.int64), np.empty(0)
        if not len(place):
            return none
        entries = _ranges(self.head[place], self.groups_of[place])
        weight = np.repeat(idf, self.groups_of[place])
        group = self.group[entries]
        bound = np.bincount(group, weight * self.most[entries], self.n_groups) * (1 + 1e-9)
        hopeful = (bound >= least) & (bound > 0)
        if not hopeful.any():
            return none
        scores = np.zeros(self.n_groups * GROUP_DOCS)

        def open_groups(chosen: np.ndarray) -> None:
            mine = chosen[group]
            own = entries[mine]
            postings = _ranges(self.at[own], self.size[own])
            np.add(scores, np.bincount(self.docs[postings], np.repeat(weight[mine], self.size[own]) * self.weights[postings], len(scores)), out=scores)

        first = np.zeros(self.n_groups, bool)
        first[np.argsort(-bound)[:_FIRST_GROUPS]] = True
        open_groups(first & hopeful)
        if len(scores) > k:
            least = max(least, np.partition(scores, -k)[-k])
        rest = ~first & hopeful & (bound >= least)
        if rest.any():
            open_groups(rest)
            if len(scores) > k:
                least = max(least, np.partition(scores, -k)[-k])
        found = np.flatnonzero((scores > 0) & (scores >= least))
        return found, scores[found]


def _query_blocks(weighted: DataFrame, block_queries: int) -> DataFrame:
    """Queries of each partition in rows of up to ``block_queries``, numbered within it."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        block = 0
        for b in batches:
            for at in range(0, len(b), block_queries):
                part = pa.Table.from_batches([b.slice(at, block_queries)])
                yield _one_row({
                    "block": (block, pa.int64()),
                    "query_ids": (part.column("id").to_pylist(), pa.list_(pa.int64())),
                    "query_sizes": (_sizes(part), pa.list_(pa.int64())),
                    "query_terms": (_flat(part, "terms").astype(np.int64).tobytes(), pa.binary()),
                    "idfs": (_flat(part, "idfs").astype(float).tobytes(), pa.binary()),
                })
                block += 1

    return weighted.mapInArrow(run, "block long, query_ids array<long>, query_sizes array<long>, query_terms binary, idfs binary")


class _Block:
    """The queries of one block and their best documents so far, as ``(-score, id is null, id)``."""

    def __init__(self, row: dict[str, pa.Scalar], k: int):
        self.ids, self.k = row["query_ids"].as_py(), k
        cuts = np.cumsum(row["query_sizes"].values.to_numpy())[:-1]
        self.terms = np.split(np.frombuffer(row["query_terms"].as_buffer(), np.int64).copy(), cuts)
        self.idfs = np.split(np.frombuffer(row["idfs"].as_buffer(), float).copy(), cuts)
        self.best: list[list[tuple[float, bool, int]]] = [[] for _ in self.ids]

    def search(self, index: ShardIndex, ids: list[int | None]) -> None:
        for q, best in enumerate(self.best):
            found, scores = index.top(self.terms[q], self.idfs[q], self.k, -best[-1][0] if len(best) == self.k else 0.0)
            if len(found):
                new = ((-s, ids[d] is None, ids[d] or 0) for d, s in zip(found.tolist(), scores.tolist()))
                self.best[q] = heapq.nsmallest(self.k, itertools.chain(best, new))

    def results(self) -> pa.RecordBatch:
        rows = [(q, None if null else d, -s) for q, best in zip(self.ids, self.best) for s, null, d in best]
        columns = [*zip(*rows)] or [(), (), ()]
        return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, (pa.int64(), pa.int64(), pa.float64()))], ["query_id", "doc_id", "score"])


def search(docs: DataFrame, queries: DataFrame, k: int = 10, k1: float = 1.2, b: float = 0.75, shard_docs: int = 16_384, block_queries: int = 2_048) -> DataFrame:
    """``query_id, rank, doc_id, score``: the ``k`` best documents for every query text.

    Both tables have doc_id and text.  A term counts as often as the query has
    it.  Equal scores are ranked by doc_id, a null one last.  Documents without a common term
    are not results, so null and empty queries have none.  Ids should be
    unique; rows that repeat an id are documents of their own.  A task takes a
    block of queries past up to 64 shards, one after another.
    """
    spark = docs.sparkSession
    # A file for each shard, as Spark's reader takes in many rows at a time.
    corpus = written(shards(docs, shard_docs), "shards", rows_per_file=1)
    asked = written(term_counts(queries), "query-terms")
    n_shards, n, words = corpus.agg(F.count("*"), F.sum(F.size("ids")), F.sum(F.aggregate("words", F.lit(0).cast("long"), lambda x, y: x + y))).first()
    n, mean = n or 0, max(1.0, (words or 0) / max(1, n or 0))
    in_query = asked.select(F.explode("terms").alias("t")).distinct()
    df = corpus.select(F.inline(F.arrays_zip("terms", "sizes"))).join(in_query, F.col("terms") == F.col("t"), "left_semi")
    df = df.groupBy(F.col("terms").alias("term")).agg(F.sum("sizes").alias("df"))
    idf = df.select("term", F.log1p((n - F.col("df") + 0.5) / (F.col("df") + 0.5)).alias("idf"))
    weighted = asked.select("id", F.inline(F.arrays_zip("terms", "counts"))).join(idf, F.col("terms") == F.col("term"))
    weighted = weighted.groupBy("id").agg(F.collect_list("term").alias("terms"), F.collect_list(F.col("idf") * F.col("counts")).alias("idfs"))

    blocks = max(1, -(-asked.count() // block_queries))
    blocked = _query_blocks(written(weighted, "queries").repartition(blocks, "id"), block_queries)
    # Enough tasks for every core, however few the blocks are.
    parts = max(1, -(-n_shards // _SHARDS_PER_TASK), -(-4 * spark.sparkContext.defaultParallelism // blocks))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        met: dict[int, _Block] = {}
        shard = index = ids = None
        for batch in batches:
            for at in range(len(batch)):
                row = {name: batch.column(name)[at] for name in batch.schema.names}
                if row["shard"].as_py() != shard:
                    shard, ids = row["shard"].as_py(), row["ids"].as_py()
                    found, counts = (np.frombuffer(row[c].as_buffer(), t).astype(to) for c, t, to in (("docs", np.uint16, np.int64), ("counts", np.uint32, float)))
                    norm = k1 * (1 - b + b * row["words"].values.to_numpy() / mean)
                    index = ShardIndex(row["terms"].values.to_numpy(), row["sizes"].values.to_numpy(), found, counts * (k1 + 1) / (counts + norm[found]), len(ids))
                block = row["block"].as_py()
                if block not in met:
                    met[block] = _Block(row, k)
                met[block].search(index, ids)
        for block in met.values():
            yield block.results()

    # The hint keeps the planner from sending all queries to every machine.
    pairs = corpus.withColumn("shard", F.monotonically_increasing_id()).coalesce(parts).crossJoin(blocked.hint("shuffle_replicate_nl"))
    top = pairs.mapInArrow(run, "query_id long, doc_id long, score double")
    best = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), F.asc_nulls_last("doc_id")))
    return top.withColumn("rank", best).where(F.col("rank") <= k).select("query_id", "rank", "doc_id", "score")
