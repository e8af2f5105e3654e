"""Connected components of a link table by alternating large-star and small-star rounds."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ballpark.llm.shared import written


def _stars(links: DataFrame, larger_only: bool) -> DataFrame:
    """Point neighbours at the smallest neighbour of their node.

    Each round reduces to one minimum per node before it joins back, so a node
    with very many links is combined map-side and its join partition can be
    split by adaptive execution.
    """
    both = links.union(links.select("b", "a")) if larger_only else links
    least = both.groupBy(F.col("a").alias("n")).agg(F.min("b").alias("m"))
    least = least.select("n", F.least("n", "m").alias("m"))
    moved = both.join(least, both["a"] == least["n"])
    if larger_only:
        moved = moved.where("b > a").select(F.col("b").alias("a"), F.col("m").alias("b"))
    else:
        moved = moved.select(F.col("b").alias("a"), F.col("m").alias("b")).union(
            least.select(F.col("n").alias("a"), F.col("m").alias("b"))
        )
    return moved.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()


def connected_components(links: DataFrame) -> DataFrame:
    """``links`` (a, b) of longs to ``(node, component)``, component being the smallest node reachable.

    Only nodes that have a link appear.  A null or self link joins nothing.
    Every round is written to the shared folder; the number of rounds grows
    with the logarithm of the longest chain.
    """
    a, b = links.columns
    links = (
        links.select(F.greatest(a, b).alias("a"), F.least(a, b).alias("b"))
        .where(links[a].isNotNull() & links[b].isNotNull() & (links[a] != links[b]))
        .distinct()
    )
    state, links = None, written(links, "links")
    while True:
        row = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if row[0] == 0 or tuple(row) == state:
            break
        state = tuple(row)
        links = written(_stars(_stars(links, True), False), "links")
    hubs = links.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()
    return links.select(F.col("a").alias("node"), F.col("b").alias("component")).union(hubs)
