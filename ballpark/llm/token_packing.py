"""Packing token ids into rows of equal length.

Documents are tokenised and cut, without loss, into segments of at most
``seq_len`` ids.  Segments are dealt out to shards of bounded size, and each
shard is packed best-fit decreasing: the longest segment first, into the row
with the least room that still holds it.  A segment tree over the possible
amounts of room finds that row in a logarithmic number of steps.

A row stores its ids as little-endian 16- or 32-bit integers, the cumulative
lengths of its segments, and where positions start again from zero, so
attention and positions need not cross documents.
"""

from __future__ import annotations

import base64
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Splits text into the stretches within which byte pairs are merged.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


class RoomTree:
    """Rows by the room they have left; finds the least sufficient room."""

    def __init__(self, seq_len: int):
        self.size = 1 << seq_len.bit_length()
        self.any = bytearray(2 * self.size)
        self.rows: list[list[int]] = [[] for _ in range(seq_len + 1)]

    def add(self, room: int, row: int) -> None:
        self.rows[room].append(row)
        at = room + self.size
        while at and not self.any[at]:
            self.any[at] = 1
            at >>= 1

    def take(self, need: int) -> tuple[int, int] | None:
        """Remove and return (room, row) of the fullest row with room for ``need``."""
        at = need + self.size
        while not self.any[at]:  # up to the first subtree to the right that has a row
            while at & 1:
                at >>= 1
            if not at:
                return None
            at += 1
        while at < self.size:
            at = 2 * at + (not self.any[2 * at])
        room = at - self.size
        row = self.rows[room].pop()
        if not self.rows[room]:
            self.any[at] = 0
            while at > 1 and not (self.any[at] or self.any[at ^ 1]):
                at >>= 1
                self.any[at] = 0
        return room, row


def best_fit_decreasing(lengths: np.ndarray, seq_len: int) -> list[list[int]]:
    """Segments of each row, by their places in ``lengths``."""
    tree, rows = RoomTree(seq_len), []
    for k in np.argsort(-lengths, kind="stable").tolist():
        need = int(lengths[k])
        room, row = tree.take(need) or (seq_len, len(rows))
        if row == len(rows):
            rows.append([])
        rows[row].append(k)
        if room > need:
            tree.add(room - need, row)
    return rows


class BytePairEncoder:
    """An encoder for ``pack_tokens`` from a file of byte-pair ranks, which is read here and travels with the job."""

    def __init__(self, ranks_file: str):
        with open(ranks_file, "rb") as lines:
            self.ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
        self.encoding = None

    def __getstate__(self) -> dict:
        return {"ranks": self.ranks, "encoding": None}

    def __call__(self, texts: list[str]) -> list[np.ndarray]:
        import tiktoken

        if self.encoding is None:
            self.encoding = tiktoken.Encoding("ranks", pat_str=SPLIT_PATTERN, mergeable_ranks=self.ranks, special_tokens={})
        return [np.array(self.encoding.encode_ordinary(t), np.uint32) for t in texts]


def position_ids(cu_seqlens: list[int], seq_len: int) -> np.ndarray:
    """Position of every id in its segment; padding counts on from zero too."""
    starts = np.zeros(seq_len, np.int64)
    starts[[c for c in cu_seqlens if c < seq_len]] = [c for c in cu_seqlens if c < seq_len]
    return np.arange(seq_len) - np.maximum.accumulate(starts)


def pack_tokens(
    docs: DataFrame, encode: Callable[[list[str]], list[np.ndarray]], vocabulary: int, seq_len: int = 2048, pad_id: int = 0, shard_bytes: int = 16 << 20
) -> DataFrame:
    """Packed rows of all texts: ``shard, row, ids, cu_seqlens, position_resets, doc_ids, doc_offsets``.

    ``ids`` holds ``seq_len`` ids, padded at the end; 16-bit if the vocabulary
    allows.  Segment k spans ``cu_seqlens[k]`` to ``cu_seqlens[k + 1]`` and holds
    the ids of document ``doc_ids[k]`` from ``doc_offsets[k]`` on, so the
    documents can be put together again.  Null and empty texts have no ids and
    no segment.  Every shard ends with at most a few rows that are not full.
    """
    kind = np.dtype("<u2") if max(vocabulary, pad_id + 1) <= 1 << 16 else np.dtype("<u4")
    shared = docs.sparkSession.sparkContext.broadcast(encode)

    def tokenise(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, len(batch), 100):
                part = batch.slice(at, 100)
                found = shared.value(part.column(1).to_pylist())
                cut = [(d, k, i[k : k + seq_len].astype(kind).tobytes()) for d, i in zip(part.column(0).to_pylist(), found) for k in range(0, len(i), seq_len)]
                columns = [*zip(*cut)] or [(), (), ()]
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, (pa.int64(), pa.int64(), pa.binary()))], ["doc_id", "offset", "ids"])

    def pack(shard: tuple, table: pa.Table) -> pa.Table:
        table = table.sort_by([("doc_id", "ascending"), ("offset", "ascending")])
        doc_ids, offsets, ids = (table.column(c).to_pylist() for c in ("doc_id", "offset", "ids"))
        rows = best_fit_decreasing(np.array([len(i) // kind.itemsize for i in ids], np.int64), seq_len)
        padding = np.full(seq_len, pad_id, kind).tobytes()
        whole = [b"".join([ids[k] for k in r]) for r in rows]
        ends = [np.cumsum([0, *(len(ids[k]) // kind.itemsize for k in r)]).tolist() for r in rows]
        return pa.table(
            {
                "shard": pa.array([shard[0].as_py()] * len(rows), pa.int64()),
                "row": pa.array(range(len(rows)), pa.int64()),
                "ids": pa.array([w + padding[len(w) :] for w in whole], pa.binary()),
                "cu_seqlens": pa.array(ends, pa.list_(pa.int32())),
                "position_resets": pa.array([e[:-1] for e in ends], pa.list_(pa.int32())),
                "doc_ids": pa.array([[doc_ids[k] for k in r] for r in rows], pa.list_(pa.int64())),
                "doc_offsets": pa.array([[offsets[k] for k in r] for r in rows], pa.list_(pa.int64())),
            }
        )

    rows = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).where(F.length("text") > 0)
    shards = max(1, -(-(rows.agg(F.sum(F.octet_length("text"))).first()[0] or 0) // shard_bytes))
    segments = rows.mapInArrow(tokenise, "doc_id long, offset long, ids binary").withColumn("shard", F.pmod(F.xxhash64("doc_id", "offset"), F.lit(shards)))
    return segments.groupBy("shard").applyInArrow(
        pack, "shard long, row long, ids binary, cu_seqlens array<int>, position_resets array<int>, doc_ids array<long>, doc_offsets array<long>"
    )
