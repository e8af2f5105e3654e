"""Centroid clustering of integer vectors over subvector dictionaries.

The vectors are encoded once, in row groups: each group splits its dimensions
into blocks and stores, per block, the distinct subvectors and one code per
row.  Nothing is rounded, so a round needs the distance of a centroid to each
distinct subvector only once; the distance to a row is the sum of those of its
codes.  Sums over a cluster come from counting codes.  Neighbouring blocks are
joined while the joint dictionary is no larger than the two it replaces, so
groups full of copies end with a few long subvectors.

All arithmetic is exact.  A round sends one count, sum and inertia per cluster
and task through the shuffle.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ballpark.llm.shared import written
from ballpark.llm.whitening import integers, is_finite_vector, rows_of

#: Entries this large or larger after scaling could take a squared distance beyond a long.
LARGEST_ENTRY = 2**26

_GROUP = "keys array<{key}>, size int, codes array<binary>, subvectors array<binary>"
_TOTALS = "cluster int, at int, value decimal(38,0)"


def encode_blocks(x: np.ndarray) -> list[tuple[np.ndarray, np.ndarray]]:
    """Codes and distinct subvectors of each block of dimensions, in order of the dimensions."""
    blocks = []
    for column in x.T:
        distinct, codes = np.unique(column, return_inverse=True)
        blocks.append((codes.ravel(), distinct[:, None]))
        while len(blocks) > 1:
            (a, left), (b, right) = blocks[-2:]
            pairs, codes = np.unique(a * len(right) + b, return_inverse=True)
            if len(pairs) > len(left) + len(right):
                break
            blocks[-2:] = [(codes.ravel(), np.hstack([left[pairs // len(right)], right[pairs % len(right)]]))]
    return blocks


def _encoded(vectors: DataFrame) -> DataFrame:
    def groups(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            if b.num_rows:
                blocks = encode_blocks(rows_of(b.column(1)))
                keys = pa.ListArray.from_arrays(pa.array([0, b.num_rows], pa.int32()), b.column(0))
                small = np.uint16 if b.num_rows <= 2**16 else np.uint32
                codes = pa.array([[c.astype(small).tobytes() for c, _ in blocks]], pa.list_(pa.binary()))
                subvectors = pa.array([[s.astype(np.int64).tobytes() for _, s in blocks]], pa.list_(pa.binary()))
                yield pa.RecordBatch.from_arrays([keys, pa.array([b.num_rows], pa.int32()), codes, subvectors], ["keys", "size", "codes", "subvectors"])

    return vectors.mapInArrow(groups, _GROUP.format(key=vectors.schema["key"].dataType.simpleString()))


def _blocks(size: pa.Scalar, codes: pa.Scalar, subvectors: pa.Scalar) -> Iterator[tuple[slice, np.ndarray, np.ndarray]]:
    """The dimensions, codes and distinct subvectors of each block of one row group."""
    start = 0
    for raw, distinct in zip(codes.as_py(), subvectors.as_py()):
        code = np.frombuffer(raw, np.uint16 if len(raw) == 2 * size.as_py() else np.uint32).astype(np.int64)
        flat = np.frombuffer(distinct, np.int64)
        width = len(flat) // (int(code.max()) + 1)
        yield slice(start, start + width), code, flat.reshape(-1, width)
        start += width


def assign(blocks: list[tuple[slice, np.ndarray, np.ndarray]], centroids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Nearest centroid of each row (ties: the smaller number) and its squared distance."""
    distance = 0
    for at, codes, subvectors in blocks:
        partial = sum((subvectors[:, d, None] - centroids[None, :, at.start + d]) ** 2 for d in range(subvectors.shape[1]))
        distance = distance + partial[codes]
    nearest = distance.argmin(1)
    return nearest, distance[np.arange(len(nearest)), nearest]


def _totals(groups: DataFrame, centroids: np.ndarray) -> tuple[list[int], list[list[int]], list[int]]:
    """Rows, componentwise sums and summed distance of each cluster."""
    k, dims = centroids.shape

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((k, dims + 2), object)
        for b in batches:
            for group in zip(*b.columns):
                blocks = list(_blocks(*group))
                nearest, distance = assign(blocks, centroids)
                for c in range(k):
                    total[c, dims] += int((nearest == c).sum())
                    total[c, dims + 1] += sum(distance[nearest == c].tolist())
                for at, code, sub in blocks:
                    members = np.bincount(nearest * len(sub) + code, minlength=k * len(sub)).reshape(k, len(sub))
                    total[:, at] += (members @ sub).astype(object)
        cluster, at = np.indices(total.shape)
        values = pa.array([int(v) for v in total.ravel()], pa.decimal128(38, 0))
        yield pa.RecordBatch.from_arrays([pa.array(cluster.ravel(), pa.int32()), pa.array(at.ravel(), pa.int32()), values], ["cluster", "at", "value"])

    total = np.zeros((k, dims + 2), object)
    sums = groups.select("size", "codes", "subvectors").mapInArrow(count, _TOTALS).groupBy("cluster", "at").agg(F.sum("value").alias("value"))
    for cluster, at, value in sums.collect():
        total[cluster, at] = int(value)
    return total[:, dims].tolist(), total[:, :dims].tolist(), total[:, dims + 1].tolist()


def cluster_vectors(df: DataFrame, key: str = "vec_id", vector: str = "embedding", dims: int = 64, scale: int = 1024, k: int = 8, rounds: int = 10, seed: str = "3") -> DataFrame:
    """Cluster vectors, scaled and rounded down to integers, around ``k`` integer centroids.

    The centroids start as the vectors whose ``seed:key`` has the smallest
    SHA-256 in hexadecimal, and move ``rounds`` times to the mean of their
    vectors, rounded down; an empty one stays.  Returns the key, ``cluster``,
    ``distance`` (squared), ``cluster_inertia``, ``inertia`` and
    ``centroid_sha256`` (of the final centroid's entries joined by commas).

    Repeated rows count and come back each; rows equal in key start as
    centroids in the order of their vectors.  With fewer rows than ``k``, every
    row starts a centroid.  Null vectors, vectors of another length than
    ``dims`` and vectors with null, NaN, infinite or (2**26 after scaling and
    more) huge entries give no rows, as does an empty table.
    """
    x = integers(F.col(vector), scale)
    usable = is_finite_vector(F.col(vector)) & (F.size(vector) == dims)
    kept = df.where(usable).select(F.col(key).alias("key"), x.alias("x")).where(F.forall("x", lambda c: F.abs(c) < LARGEST_ENTRY))
    label = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("key").cast("string"), F.lit(""))), 256)
    first = kept.select("x", label.alias("label")).orderBy("label", "x").limit(k).collect()
    key_type = kept.schema["key"].dataType.simpleString()
    result = f"key {key_type}, cluster int, distance long"
    if not first:
        rows, finals = df.sparkSession.createDataFrame([], result), []
    else:
        centroids = np.array([r["x"] for r in first], np.int64)
        groups = written(_encoded(kept), "subvectors")
        for _ in range(rounds):
            sizes, sums, _inertia = _totals(groups, centroids)
            centroids = np.array([[v // n for v in s] if n else old for n, s, old in zip(sizes, sums, centroids.tolist())], np.int64)
        inertia = _totals(groups, centroids)[2]

        def nearest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for b in batches:
                for keys, *group in zip(*b.columns):
                    cluster, distance = assign(list(_blocks(*group)), centroids)
                    yield pa.RecordBatch.from_arrays([keys.values, pa.array(cluster, pa.int32()), pa.array(distance)], ["key", "cluster", "distance"])

        rows = groups.mapInArrow(nearest, result)
        finals = [(i, hashlib.sha256(",".join(map(str, c)).encode()).hexdigest()) for i, c in zip(inertia, centroids.tolist())]
    own = F.array(*[F.lit(i).cast("long") for i, _ in finals]) if finals else F.array().cast("array<long>")
    digests = F.array(*[F.lit(d) for _, d in finals]) if finals else F.array().cast("array<string>")
    return rows.select(
        F.col("key").alias(key),
        "cluster",
        "distance",
        F.get(own, F.col("cluster")).alias("cluster_inertia"),
        F.lit(sum(i for i, _ in finals)).cast("long").alias("inertia"),
        F.get(digests, F.col("cluster")).alias("centroid_sha256"),
    )
