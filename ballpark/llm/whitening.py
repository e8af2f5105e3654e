"""Whitening of embeddings from exact integer cross-products.

Vectors are scaled and rounded down to integers.  Each task shifts its
dimensions to start at zero, slices them into bit planes and packs a plane's
bits over many rows into 64-bit words.  The cross-product of two dimensions is
then a weighted sum of population counts of ANDed words, exact whatever the
number of rows.  A constant dimension of ones rides along, so the row count and
the sums are cross-products too.  Only the summed table of one number per pair
of dimensions reaches the driver, which centres it as integers before the
eigenvalue decomposition.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from decimal import Decimal

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def is_finite_vector(vector: Column) -> Column:
    """True for a vector that is not null and holds neither null nor non-finite entries."""
    entry_ok = lambda c: c.isNotNull() & ~F.isnan(c) & (F.abs(c) < F.lit(float("inf")))
    return F.coalesce(F.forall(vector, entry_ok), F.lit(False))


def integers(vector: Column, scale: int) -> Column:
    """Entries times ``scale`` as double, rounded down to long."""
    return F.transform(vector, lambda c: F.floor(c.cast("double") * F.lit(float(scale))))


def rows_of(vectors: pa.Array) -> np.ndarray:
    """A list column whose vectors all have one length as a matrix, without a copy."""
    return vectors.flatten().to_numpy(zero_copy_only=False).reshape(len(vectors), -1)


def cross_products(x: np.ndarray) -> np.ndarray:
    """``x.T @ x`` of a long matrix as Python integers, from population counts of its bit planes."""
    n, dims = x.shape
    low = x.min(0)
    shifted = x.view(np.uint64) - low.view(np.uint64)  # wraps around to the true difference, below 2**64
    width = max(1, int(shifted.max()).bit_length())
    planes = np.zeros((width, dims, -(-n // 64) * 8), np.uint8)
    for b in range(width):
        bits = np.packbits((shifted >> np.uint64(b)).astype(np.uint8) & 1, axis=0)
        planes[b, :, : len(bits)] = bits.T
    words = planes.view(np.uint64)
    weights = np.array([1 << b for b in range(width)], object)
    product = np.zeros((dims, dims), object)
    for i in range(dims):
        for b in range(width):
            counts = np.bitwise_count(words[:, i:] & words[b, i]).sum(-1, dtype=np.int64)
            product[i, i:] += weights @ counts.astype(object) * (1 << b)
    product = np.triu(product) + np.triu(product, 1).T
    sums = np.array([weights @ np.bitwise_count(words[:, i]).sum(-1, dtype=np.int64).astype(object) for i in range(dims)], object)
    low = low.astype(object)
    return product + np.outer(low, sums) + np.outer(sums, low) + n * np.outer(low, low)


@dataclass
class Whitening:
    """Row count, sums, covariance and the leading components, one column of ``projection`` each."""

    n: int
    sums: np.ndarray
    projection: np.ndarray
    explained: np.ndarray
    identity_error: float


def fit_whitening(vectors: DataFrame, dims: int, components: int) -> Whitening:
    """Fit on the distinct vectors of the column ``x`` (array of ``dims`` longs).

    Components without variance cannot be scaled to one and are left out.
    """

    def scatter(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((dims + 1, dims + 1), object)
        for b in batches:
            if b.num_rows:
                total += cross_products(np.hstack([rows_of(b.column(0)), np.ones((b.num_rows, 1), np.int64)]))
        i, j = np.triu_indices(dims + 1)
        values = pa.array([Decimal(int(v)) for v in total[i, j]], pa.decimal128(38, 0))
        yield pa.RecordBatch.from_arrays([pa.array(i, pa.int32()), pa.array(j, pa.int32()), values], ["i", "j", "value"])

    parts = vectors.select("x").distinct().mapInArrow(scatter, "i int, j int, value decimal(38,0)")
    products = np.zeros((dims + 1, dims + 1), object)
    for i, j, value in parts.groupBy("i", "j").agg(F.sum("value").alias("value")).collect():
        products[i, j] = products[j, i] = int(value)
    n, sums = products[dims, dims], products[dims, :dims]
    if not n:
        return Whitening(0, sums, np.zeros((dims, 0)), np.zeros(0), 0.0)
    centred = n * products[:dims, :dims] - np.outer(sums, sums)
    covariance = np.array([[v / (n * n) for v in row] for row in centred], float)
    values, vectors_ = np.linalg.eigh(covariance)
    best = [i for i in np.argsort(-values, kind="stable")[:components] if values[i] > 1e-12 * values.sum()]
    projection = vectors_[:, best] / np.sqrt(values[best])
    left = projection.T @ covariance @ projection - np.eye(len(best))
    return Whitening(n, sums, projection, values[best] / np.trace(covariance), float(np.abs(left).max(initial=0)))


def deviations(x: np.ndarray, n: int, sums: np.ndarray) -> list[int | None]:
    """Exact sums of ``(n * x - sums) ** 2`` by row; None where a long cannot hold one."""
    largest = n * max(abs(int(x.min())), abs(int(x.max()))) + max(abs(s) for s in sums)
    if x.shape[1] * largest**2 < 2**63:
        return ((n * x - sums.astype(np.int64)) ** 2).sum(1).tolist()
    exact = ((n * x.astype(object) - sums) ** 2).sum(1)
    return [v if v < 2**63 else None for v in exact]


def whiten(df: DataFrame, key: str = "vec_id", vector: str = "embedding", scale: int = 256, components: int = 4) -> DataFrame:
    """Project every vector on the leading components, scaled to unit variance.

    One row per input row and component: the key, ``component`` (from 1, by
    falling variance), ``n`` (distinct vectors fitted on), ``deviation`` (squared
    distance from the mean times n squared, exact; null beyond a long),
    ``whitened``, ``explained`` (share of the variance) and ``identity_error``
    (how far the covariance of the whitened values is from the identity).

    Repeated rows weigh once in the fit and come back each.  Null vectors, and
    vectors with null, NaN or infinite entries, give no rows; nor do vectors of
    another length than the most frequent one (ties: the longer), since they
    share no space.  An empty table, or one distinct vector only, gives no rows.
    """
    kept = df.where(is_finite_vector(F.col(vector))).select(F.col(key).alias("key"), integers(F.col(vector), scale).alias("x"))
    sizes = kept.groupBy(F.size("x").alias("dims")).count().orderBy(F.desc("count"), F.desc("dims")).first()
    dims = sizes["dims"] if sizes else 0
    kept = kept.where(F.size("x") == dims)
    fit = fit_whitening(kept, dims, components) if dims else Whitening(0, np.zeros(0), np.zeros((0, 0)), np.zeros(0), 0.0)
    found = len(fit.explained)
    key_type = kept.schema["key"].dataType.simpleString()

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        mean = np.array([s / fit.n for s in fit.sums]) if found else None
        for b in batches:
            if not b.num_rows or not found:
                continue
            x = rows_of(b.column(1))
            values = ((x - mean) @ fit.projection).ravel()
            whitened = pa.ListArray.from_arrays(pa.array(np.arange(0, len(values) + 1, found), pa.int32()), pa.array(values))
            yield pa.RecordBatch.from_arrays([b.column(0), pa.array(deviations(x, fit.n, fit.sums), pa.int64()), whitened], ["key", "deviation", "whitened"])

    rows = kept.mapInArrow(project, f"key {key_type}, deviation long, whitened array<double>")
    explained = F.array(*[F.lit(float(e)) for e in fit.explained]) if found else F.array().cast("array<double>")
    return rows.select("key", "deviation", F.posexplode("whitened").alias("at", "whitened")).select(
        F.col("key").alias(key),
        (F.col("at") + 1).alias("component"),
        F.lit(fit.n).cast("long").alias("n"),
        "deviation",
        "whitened",
        F.get(explained, F.col("at")).alias("explained"),
        F.lit(fit.identity_error).alias("identity_error"),
    )
