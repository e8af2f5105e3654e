"""Benchmark decontamination: test items inside documents, by containment of word shingles.

An item is contained when at least ``threshold`` of its distinct shingles occur
in the document.  A short item in a long document has next to no Jaccard
similarity with it, so the search is for containment and is partitioned by
size: an item with q shingles is represented by its MinHash sketch, the
q - ceil(threshold * q) + 1 smallest shingle hashes.  At most that many less
one can be missing from a document that contains the item, so a document that
holds none of the sketch cannot contain it, whatever the document's length.

Documents that hold a sketch value are candidates; exact comparison of the
shingles' words decides.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ballpark.llm.shared import written


def _words(text: Column) -> Column:
    """Lower-case runs of letters and digits; the rest only separates."""
    return F.filter(F.split(F.lower(text), r"[^\p{L}\p{N}]+"), lambda w: w != "")


def _windows(values: str, size: int, join) -> Column:
    """``join`` of every ``size`` neighbours in an array column; none if there are fewer."""
    n = F.size(values) - size + 1
    starts = F.when(n > 0, F.sequence(F.lit(0), F.greatest(n, F.lit(1)) - 1))
    return F.transform(starts, lambda i: join([F.get(F.col(values), i + j) for j in range(size)]))


def _hashed(df: DataFrame, size: int) -> Column:
    return _windows("word_hashes", size, lambda parts: F.xxhash64(*parts))


def find_leaks(docs: DataFrame, items: DataFrame, shingle_words: int = 5, threshold: float = 0.8) -> DataFrame:
    """``doc_id, item_id, shared, item_shingles, containment`` for every contained item, once each.

    ``docs`` has doc_id and text, ``items`` item_id and text; other columns are
    ignored.  Letter case, punctuation and white space do not matter.  Null and
    short texts, with fewer than ``shingle_words`` words, have no shingle: such
    items are never reported.  Repeated rows count once; rows that share an id
    are one document or item with the shingles of all.
    """
    item = items.select(F.col("item_id").alias("i"), _words(F.col("text")).alias("words"))
    item = item.select("i", F.explode(_windows("words", shingle_words, lambda p: F.concat_ws(" ", *p))).alias("shingle")).distinct()
    hashes = [F.xxhash64(F.get(F.split("shingle", " "), F.lit(j))) for j in range(shingle_words)]
    item = written(item.withColumn("h", F.xxhash64(*hashes)), "item-shingles")

    sizes = item.groupBy(F.col("i").alias("i_")).agg(F.count("*").alias("q"))
    item = item.join(sizes, F.col("i").eqNullSafe(F.col("i_"))).drop("i_")
    place = F.row_number().over(Window.partitionBy("i").orderBy("h", "shingle"))
    sketch = item.withColumn("place", place).where(F.col("place") <= F.col("q") - F.ceil(F.col("q") * F.lit(threshold) - 1e-9) + 1)
    sketch = written(sketch.select(F.col("h").alias("sketch_h"), "i").distinct(), "item-sketches")
    largest = sketch.agg(F.max("sketch_h")).first()[0]
    if largest is None:
        largest = -(2**63)

    doc = docs.select(F.col("doc_id").alias("d"), F.transform(_words(F.col("text")), lambda w: F.xxhash64(w)).alias("word_hashes"))
    doc = doc.select("d", F.explode(F.filter(_hashed(doc, shingle_words), lambda h: h <= F.lit(largest))).alias("h"))
    found = doc.join(sketch, F.col("h") == F.col("sketch_h")).select("d", "i").distinct()
    found = written(found, "leak-candidates")

    # Exact: shingles as words, only of documents with a candidate.
    with_candidate = found.select(F.col("d").alias("c")).distinct()
    suspect = docs.select(F.col("doc_id").alias("d"), "text").join(with_candidate, F.col("d").eqNullSafe(F.col("c")), "left_semi")
    suspect = suspect.select("d", _words(F.col("text")).alias("words"))
    suspect = suspect.select("d", F.explode(F.array_distinct(_windows("words", shingle_words, lambda p: F.concat_ws(" ", *p)))).alias("s"))
    hits = suspect.join(item.select("i", "q", "shingle"), F.col("s") == F.col("shingle")).groupBy("d", "i", "q").agg(F.countDistinct("s").alias("shared"))
    sure = hits.where(F.col("shared") >= F.col("q") * F.lit(threshold) - 1e-9)
    # Only pairs that the sketches found count.
    pair = found.select(F.col("d").alias("fd"), F.col("i").alias("fi"))
    sure = sure.join(pair, F.col("d").eqNullSafe(F.col("fd")) & F.col("i").eqNullSafe(F.col("fi")), "left_semi")
    return sure.select(
        F.col("d").alias("doc_id"), F.col("i").alias("item_id"), "shared", F.col("q").alias("item_shingles"), (F.col("shared") / F.col("q")).alias("containment")
    )


def remove_leaked(docs: DataFrame, items: DataFrame, shingle_words: int = 5, threshold: float = 0.8) -> DataFrame:
    """The documents that contain no item, with all their columns.  A row without an id stays."""
    leaked = find_leaks(docs, items, shingle_words, threshold).select(F.col("doc_id").alias("leaked_id")).distinct()
    return docs.join(leaked, docs["doc_id"] == leaked["leaked_id"], "left_anti")
