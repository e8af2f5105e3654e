"""Versioned merges: latest version wins, or first arrival wins.

Both are written as one keyed aggregation with ``min_by`` / ``max_by`` over a
struct of the row, not as a ranking window.  Aggregates combine map-side, so a
key with a huge number of versions (one hot game re-sent over and over) is
reduced inside each task before the shuffle instead of landing whole in one
window partition.

Arrival order is ``(_src, file_seq, row_idx)``: stored rows have ``_src`` 0
and count as earlier than every feed row (``_src`` 1).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

ARRIVAL = ["_src", "file_seq", "row_idx"]


def with_arrival(df: DataFrame, src: int) -> DataFrame:
    """Tag rows with their source rank; stored tables get position (-1, -1)."""
    out = df.withColumn("_src", F.lit(src))
    for c in ("file_seq", "row_idx"):
        if c not in df.columns:
            out = out.withColumn(c, F.lit(-1).cast("bigint"))
    return out


def _arrival():
    return F.struct(*[F.col(c) for c in ARRIVAL])


def latest_versions(
    rows: DataFrame, keys: list[str], version: str, columns: list[str]
) -> DataFrame:
    """One row per key: the latest version by ``version``, earliest arrival among equals.

    If a key's first arrival has a NULL version it wins outright; a later
    NULL-versioned row never replaces another.  The winner's values are kept
    whole -- nothing is merged across versions.  ``rows`` must carry the
    arrival columns (see :func:`with_arrival`).
    """
    values = [c for c in columns if c not in keys]
    row = F.struct(*[F.col(c) for c in values])
    rank = F.when(
        F.col(version).isNotNull(),
        F.struct(
            F.col(version),
            (-F.col("_src")).alias("s"),
            (-F.col("file_seq")).alias("f"),
            (-F.col("row_idx")).alias("r"),
        ),
    )
    agg = rows.groupBy(*keys).agg(
        F.min_by(row, _arrival()).alias("_first"),
        F.max_by(row, rank).alias("_best"),
    )
    winner = F.when(F.col("_first")[version].isNull(), F.col("_first")).otherwise(F.col("_best"))
    return agg.select(*keys, winner.alias("_w")).select(
        *[F.col(c) if c in keys else F.col("_w")[c].alias(c) for c in columns]
    )


def first_arrivals(
    rows: DataFrame, keys: list[str], columns: list[str], copies: str | None = None
) -> DataFrame:
    """One row per key: the row that arrived first; later copies are dropped.

    ``copies`` optionally names a column counting the rows of each key.
    ``rows`` must carry the arrival columns (see :func:`with_arrival`).
    """
    values = [c for c in columns if c not in keys]
    aggs = [F.min_by(F.struct(*[F.col(c) for c in values]), _arrival()).alias("_w")]
    if copies:
        aggs.append(F.count(F.lit(1)).alias(copies))
    out = rows.groupBy(*keys).agg(*aggs)
    return out.select(
        *[F.col(c) if c in keys else F.col("_w")[c].alias(c) for c in columns],
        *([copies] if copies else []),
    )


def upsert_latest(
    stored: DataFrame | None, batch: DataFrame, keys: list[str], version: str, columns: list[str]
) -> DataFrame:
    """Merge a batch of versions into a stored table (stored row = first arrival)."""
    rows = with_arrival(batch.select("file_seq", "row_idx", *columns), 1)
    if stored is not None:
        rows = with_arrival(stored.select(*columns), 0).unionByName(rows)
    return latest_versions(rows, keys, version, columns)


def insert_if_absent(
    stored: DataFrame | None,
    batch: DataFrame,
    keys: list[str],
    columns: list[str],
    only_new: bool = False,
) -> DataFrame:
    """Add batch rows whose key is not stored; the first arrival per key wins.

    Stored rows pass through untouched: only their key columns are shuffled,
    for the anti-join that keeps already-stored keys out of the batch.  With
    ``only_new`` just the added rows are returned, so an append-only table
    can store them as a new part instead of rewriting itself.
    """
    rows = with_arrival(batch.select("file_seq", "row_idx", *columns), 1)
    new = first_arrivals(rows, keys, columns)
    if stored is None:
        return new
    # Stored keys are many, though their compressed files look small enough to broadcast.
    new = new.join(stored.select(*keys).hint("merge"), keys, "left_anti")
    return new if only_new else stored.select(*columns).unionByName(new)
