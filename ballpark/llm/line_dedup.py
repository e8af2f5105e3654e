"""Removal of repeated runs of lines.

The corpus is one long sequence of line ids.  Its suffixes are ranked by their
first 1, 2, 4, ... lines: distributed prefix doubling of a suffix array, which
sorts the pairs (rank of the first half, rank of the second half) of each
round.  Suffixes whose prefix occurs once can start no repeat and drop out.
Suffixes with equal rank form one interval of the suffix array whose longest
common prefix has at least that many lines, so each interval lists all copies
of a run.  The copy that comes first by document id and line stays; later
copies go.

A run counts when it has at least ``min_words`` words.  Any such run is covered
by runs of at most ``min_words`` non-blank lines, so doubling can stop at that
depth: a few rounds, whatever the length of the documents.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ballpark.llm.shared import written


def _key(doc_id: str, text: str) -> list[Column]:
    """Rows with the same id and text are one document; a null id is a value like any other."""
    return [F.coalesce(F.col(doc_id), F.lit(-(2**63))).alias("d"), F.xxhash64(text).alias("t")]


def corpus_lines(docs: DataFrame) -> DataFrame:
    """Non-blank lines: document (d, t), place s among its non-blank lines, place p among all, words w, line id r1, second hash v."""
    numbered = F.transform(F.split("text", "\n"), lambda x, i: F.struct(i.alias("p"), F.btrim(x, F.lit(" \t\r")).alias("line")))
    # The key comes first: beside posexplode, the whole text would be hashed again for each of its lines.
    keyed = docs.select(*_key("doc_id", "text"), F.filter(numbered, lambda x: x["line"] != "").alias("lines"))
    rows = keyed.select("d", "t", F.posexplode("lines").alias("s", "x"))
    return rows.select("d", "t", "s", "x.p", F.regexp_count("x.line", F.lit(r"\S+")).alias("w"), F.xxhash64("x.line").alias("r1"), F.xxhash64(F.lit("second"), "x.line").alias("v"))


def _ahead(column: str | Column, lines: int) -> Column:
    """A value ``lines`` further on in the document; null if a line in between is missing."""
    if not lines:
        return F.col(column) if isinstance(column, str) else column
    by_doc = Window.partitionBy("d", "t").orderBy("s")
    return F.when(F.lead("s", lines).over(by_doc) == F.col("s") + lines, F.lead(column, lines).over(by_doc))


def suffix_ranks(lines: DataFrame, depth: int) -> tuple[DataFrame, list[int]]:
    """Rank the suffixes by their first 1, 2, 4, ... lines, up to ``depth``; returns columns r1, r2, r4, ...

    Only suffixes whose first line is repeated are kept.  A rank is null where
    the longer prefix occurs once.  Ranks follow the order of the line ids.
    """
    # Written first, so that the join below has its own shuffle, whose partitions can be split where a line is very common.
    repeated = written(lines.groupBy("r1").count().where("count > 1").select(F.col("r1").alias("k")), "repeated-lines")
    ranked = written(lines.join(repeated, F.col("r1") == F.col("k"), "left_semi"), "suffixes")
    sizes = [1]
    while sizes[-1] * 2 <= depth:
        h = sizes[-1]
        pairs = ranked.withColumn("next", _ahead(f"r{h}", h))
        known = pairs.where(f"r{h} is not null and next is not null")
        again = known.groupBy(F.col(f"r{h}").alias("a"), F.col("next").alias("b")).count().where("count > 1")
        # Ids given in sorted order are the ranks; writing them keeps them fixed.
        order = written(again.select("a", "b").orderBy("a", "b").withColumn(f"r{2 * h}", F.monotonically_increasing_id()), "ranks")
        joined = pairs.join(order, (F.col(f"r{h}") == F.col("a")) & (F.col("next") == F.col("b")), "left")
        ranked = written(joined.drop("next", "a", "b"), "suffixes")
        sizes.append(2 * h)
    return ranked, sizes


def repeated_lines(docs: DataFrame, min_words: int = 5) -> DataFrame:
    """Lines to delete: ``d, t`` (document) and ``p`` (place of the line), once each.

    A line is listed if it lies in a run of adjacent non-blank lines with at
    least ``min_words`` words that also starts earlier in the corpus.
    """
    by_doc = Window.partitionBy("d", "t").orderBy("s")
    lines = corpus_lines(docs).withColumn("before", F.lag("s").over(by_doc))
    lines = written(lines.where("before is null or before <> s").drop("before"), "lines")  # a repeated row counts once
    ranked, sizes = suffix_ranks(lines, min_words)
    ranked = ranked.select("*", *(_ahead("w", i).alias(f"w{i}") for i in range(min_words)), *(_ahead("p", i).alias(f"p{i}") for i in range(min_words)), *(_ahead("v", i).alias(f"v{i}") for i in range(min_words)))
    runs = []
    for n in range(1, min_words + 1):
        words = reduce(lambda a, b: a + b, (F.col(f"w{i}") for i in range(n)))
        last, first = F.col(f"w{n - 1}"), F.col("w0")
        # Not longer than needed: without its last or its first line it would have too few words.
        needed = (words >= min_words) & ((words - last < min_words) | (words - first < min_words))
        half = max(h for h in sizes if h <= n)
        # Line ids of 64 bits collide in very large corpora; a second hash of the lines tells such runs apart.
        second = F.xxhash64(*(f"v{i}" for i in range(n)))
        run = F.struct(
            F.lit(n).alias("n"), F.col(f"r{half}").alias("a"), _ahead(f"r{half}", n - half).alias("b"), second.alias("v"), F.array(*(f"p{i}" for i in range(n))).alias("ps")
        )
        runs.append(F.when(needed, run))
    found = ranked.select("d", "t", "s", F.array(*runs).alias("runs")).select("d", "t", "s", F.inline(F.filter("runs", lambda x: x.isNotNull())))
    found = written(found.where("a is not null and b is not null"), "runs")
    first = found.groupBy(*(F.col(c).alias(f"{c}_") for c in "nabv")).agg(F.min(F.struct("d", "t", "s")).alias("first"), F.count("*").alias("copies"))
    same = reduce(lambda x, y: x & y, (F.col(c) == F.col(f"{c}_") for c in "nabv"))
    first = written(first.where("copies > 1"), "first-runs")
    later = found.join(first, same).where(F.struct("d", "t", "s") > F.col("first"))
    return later.select("d", "t", F.explode("ps").alias("p")).distinct()


def deduplicate_lines(docs: DataFrame, min_words: int = 5) -> DataFrame:
    """``docs`` with later copies of repeated line runs deleted from ``text``; adds ``lines_removed``.

    One row per input row with all its columns; where a text changes and an
    ``n_chars`` column exists, that is counted anew.  A document of which every
    line is a later copy keeps an empty text.  Null and empty texts stay as
    they are.  Rows with equal id and text count as one document.
    """
    gone = repeated_lines(docs, min_words).groupBy("d", "t").agg(F.collect_set("p").alias("gone"))
    gone = gone.select(F.col("d").alias("gone_d"), F.col("t").alias("gone_t"), "gone")
    d, t = _key("doc_id", "text")
    keyed = docs.select(F.struct("*").alias("row"), d, t)
    both = keyed.join(gone, (F.col("d") == F.col("gone_d")) & (F.col("t") == F.col("gone_t")), "left")
    # Places are subtracted as sets, so the time is in proportion to the lines, however many of them go.
    both = both.withColumn("lines_", F.when(F.col("gone").isNotNull(), F.split("row.text", "\n")))
    kept = F.transform(F.array_except(F.sequence(F.lit(0), F.size("lines_") - 1), "gone"), lambda i: F.get("lines_", i))
    both = both.withColumn("text_", F.when(F.col("gone").isNull(), F.col("row.text")).otherwise(F.array_join(kept, "\n")))
    new = {"text": F.col("text_"), "n_chars": F.when(F.col("gone").isNull(), F.col("row")["n_chars"]).otherwise(F.length("text_").cast("long"))} if "n_chars" in docs.columns else {"text": F.col("text_")}
    return both.select(
        *(new.get(c, F.col("row")[c]).alias(c) for c in docs.columns if c != "lines_removed"), F.when(F.col("gone").isNull(), 0).otherwise(F.size("gone")).alias("lines_removed")
    )
