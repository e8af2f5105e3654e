"""Near-duplicates by SimHash, found with meet-in-the-middle ball hashing.

Two fingerprints that differ in at most three bits must be found without
comparing all pairs.  The 64 bits are cut into three blocks.  With one block
set aside, at most two differing bits are left for a suitable block, and then
some value within one bit of both, half the radius, meets both fingerprints.
So every distinct fingerprint emits, for each block set aside, all variants
within one bit of the rest: 132 rows.  They are shuffled by variant, and the
members of a variant are verified on all 64 bits.

For three differing bits the choice is: the block that holds exactly one of
them, or, if all lie in one block, that block, where the rest is equal.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ballpark.llm.components import connected_components
from ballpark.llm.shared import texts, written

BLOCKS = ((0, 21), (21, 42), (42, 64))
_CHUNK = 1 << 16


def fingerprint(text: bytes, shingle_words: int = 3) -> int:
    """SimHash of one whole UTF-8 text, unsigned; 0 without words.

    A bit is set if it is set in over half of the shingle hashes (XXH64, seed
    42).  Only A-Z are lower-cased; words are separated by ASCII white space.
    """
    words = text.lower().split()
    if not words:
        return 0
    ones, n = np.zeros(64, np.int64), max(1, len(words) - shingle_words + 1)
    for at in range(0, n, _CHUNK):
        part = words[at : min(at + _CHUNK, n) + shingle_words - 1]
        shingles = map(b" ".join, zip(*(part[i:] for i in range(shingle_words)))) if len(words) >= shingle_words else [b" ".join(words)]
        hashes = np.fromiter((xxhash.xxh64_intdigest(s, 42) for s in shingles), "<u8")
        ones += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(0, dtype=np.int64)
    return int(np.packbits(ones * 2 > n, bitorder="little").view("<u8")[0])


def fingerprints(docs: DataFrame, shingle_words: int = 3) -> DataFrame:
    """``doc_id, bits`` for every row; ``bits`` is the fingerprint as a signed long."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            bits = np.array([fingerprint(t, shingle_words) for t in texts(b.column(1))], np.uint64).view(np.int64)
            yield pa.RecordBatch.from_arrays([b.column(0), pa.array(bits)], ["doc_id", "bits"])

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(run, "doc_id long, bits long")


def _variants(prints: DataFrame) -> DataFrame:
    """``v, bits``: the block's number and the other bits closed up, with none or one of them flipped."""

    def ball(block: int) -> Column:
        low, high = BLOCKS[block]
        rest = F.col("bits").bitwiseAND((1 << low) - 1)
        if high < 64:
            rest = rest.bitwiseOR(F.shiftleft(F.shiftrightunsigned("bits", high), low))
        flips = F.array(F.lit(0).cast("long"), *(F.lit(1 << b).cast("long") for b in range(64 - (high - low))))
        return F.transform(flips, lambda flip: rest.bitwiseXOR(flip).bitwiseOR(block << 61))

    return prints.select(F.explode(F.concat(*map(ball, range(len(BLOCKS))))).alias("v"), "bits")


def _joined(variant: int, bits: np.ndarray, radius: int) -> tuple[np.ndarray, np.ndarray]:
    """At most one link per member of a variant; they join what the radius joins.

    Members that agree in the block set aside are within two bits of each
    other.  One of them stands for all, the one equal to the variant if it is
    there, so the comparisons grow with the values of that block and not with
    the members.
    """
    low, high = BLOCKS[variant >> 61]
    aside = (bits >> np.uint64(low)) & np.uint64((1 << (high - low)) - 1)
    rest = bits & np.uint64((1 << low) - 1)
    if high < 64:
        rest |= bits >> np.uint64(high) << np.uint64(low)
    order = np.lexsort((rest != np.uint64(variant & ((1 << 61) - 1)), aside)) if radius > 1 else np.arange(len(bits))
    bits, aside = bits[order], aside[order]
    first = np.r_[True, aside[1:] != aside[:-1]] if radius > 1 else np.full(len(bits), True)
    some = bits[first]
    stands = some[np.cumsum(first) - 1]
    label = np.arange(len(some))
    while True:
        least = label.copy()
        for at in range(0, len(some), 256):
            near = np.bitwise_count(some[at : at + 256, None] ^ some[None]) <= radius
            least[at : at + 256] = np.where(near, label[None], len(some)).min(1)
        least = least[least]
        if (least == label).all():
            break
        label = least
    own = label != np.arange(len(some))
    return np.concatenate([bits[~first], some[own]]), np.concatenate([stands[~first], some[label[own]]])


def linked_fingerprints(prints: DataFrame, radius: int = 3) -> DataFrame:
    """Links ``a, b`` that connect all distinct fingerprints (column ``bits``) within ``radius`` bits, 3 at most."""
    if not 0 <= radius <= 3:
        raise ValueError("the ball covers a radius of 0 to 3 bits")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        left_v, left_b = np.empty(0, np.int64), np.empty(0, np.uint64)
        for batch in batches:
            v = np.concatenate([left_v, batch.column(0).to_numpy()])
            b = np.concatenate([left_b, batch.column(1).to_numpy().view(np.uint64)])
            last = np.searchsorted(v, v[-1]) if len(v) else 0  # the last variant may go on in the next batch
            left_v, left_b = v[last:], b[last:]
            yield from links(v[:last], b[:last])
        yield from links(left_v, left_b)

    def links(v: np.ndarray, b: np.ndarray) -> Iterator[pa.RecordBatch]:
        starts = np.flatnonzero(np.r_[True, v[1:] != v[:-1]]) if len(v) else np.empty(0, np.int64)
        sizes = np.diff(np.r_[starts, len(v)])
        two = starts[sizes == 2]
        two = two[np.bitwise_count(b[two] ^ b[two + 1]) <= radius]
        found = [(b[two], b[two + 1])]
        for s, n in zip(starts[sizes > 2], sizes[sizes > 2]):
            found.append(_joined(int(v[s]), b[s : s + n], radius))
        one, other = (np.concatenate(x).view(np.int64) for x in zip(*found))
        if len(one):
            pairs = np.unique(np.stack([one, other], 1), axis=0)
            yield pa.RecordBatch.from_arrays([pa.array(pairs[:, 0]), pa.array(pairs[:, 1])], ["a", "b"])

    dealt = _variants(prints).repartition("v").sortWithinPartitions("v", "bits")
    return dealt.mapInArrow(run, "a long, b long").distinct()


def near_duplicates(docs: DataFrame, shingle_words: int = 3, radius: int = 3) -> DataFrame:
    """``doc_id, fingerprint, component_id`` for every row of ``docs``.

    ``fingerprint`` has 16 hexadecimal digits.  ``component_id`` is the smallest
    doc_id that can be reached over fingerprints within ``radius`` bits, the
    document itself included.  Null and empty texts have fingerprint zero and
    are linked like any other; equal texts share a fingerprint and so a
    component.  A null doc_id keeps its row and never names a component that
    has another id.
    """
    prints = written(fingerprints(docs, shingle_words), "fingerprints")
    distinct = written(prints.groupBy("bits").agg(F.min("doc_id").alias("first_id")), "distinct-fingerprints")
    joined = connected_components(linked_fingerprints(distinct.select("bits"), radius))
    named = distinct.join(joined, F.col("bits") == F.col("node"), "left").select(
        F.col("bits").alias("own"), "first_id", F.coalesce("component", "bits").alias("component")
    )
    named = written(named, "components")
    least = named.groupBy(F.col("component").alias("c")).agg(F.min("first_id").alias("component_id"))
    classes = named.join(least, F.col("component") == F.col("c")).select("own", "component_id")
    return prints.join(classes, F.col("bits") == F.col("own")).select(
        "doc_id", F.lower(F.lpad(F.hex("bits"), 16, "0")).alias("fingerprint"), "component_id"
    )


def keep_one_of_each_group(docs: DataFrame, shingle_words: int = 3, radius: int = 3) -> DataFrame:
    """The document with the smallest id of each near-duplicate group, with all its columns.

    Rows that repeat that id all stay, and so do rows without an id.
    """
    groups = near_duplicates(docs, shingle_words, radius)
    copies = groups.where("doc_id <> component_id").select(F.col("doc_id").alias("copy_id")).distinct()
    return docs.join(copies, docs["doc_id"] == copies["copy_id"], "left_anti")
