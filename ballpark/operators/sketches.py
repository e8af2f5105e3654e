"""Heavy hitters with bounded error, without counting every key exactly.

Each task summarises its rows with a Misra-Gries summary of ``k`` counters
(updated per Arrow batch with vectorised counts), so a key that holds a huge
share of the rows is just one counter.  Summaries of different tasks are
mergeable by adding counters: every estimate is at most the true count and
falls short of it by at most ``N / (k + 1)`` over ``N`` rows in total.  Only
``k`` counters per task ever reach the shuffle.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F



def _misra_gries(key: str, k: int):
    def summarise(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        summary = pd.Series(dtype="int64")
        for batch in batches:
            counts = batch[key].dropna().value_counts()
            summary = summary.add(counts, fill_value=0).astype("int64")
            if len(summary) > k:
                cut = summary.nlargest(k + 1).iloc[-1]
                summary = summary[summary > cut] - cut
        yield pd.DataFrame({key: summary.index.astype("int64"), "est": summary.values.astype("int64")})

    return summarise


def heavy_hitters(df: DataFrame, key: str, share: float, error: float) -> DataFrame:
    """Keys whose count exceeds ``share * N``, with estimates within ``error * N``.

    No key whose count is below ``(share - error) * N`` is returned.  The key
    column must be a 64-bit integer.
    """
    k = int(1.0 / (error / 2.0))  # per-key error N/(k+1) < error/2 * N
    summaries = df.select(key).mapInPandas(_misra_gries(key, k), f"{key} long, est long")
    merged = summaries.groupBy(key).agg(F.sum("est").alias("est"))
    # The row count is one number; the threshold becomes a literal in the filter.
    total = df.count()
    threshold = (share - error / 2.0) * total
    return merged.where(F.col("est") >= F.lit(threshold)).select(
        key, F.col("est").cast("double").alias("est")
    )
