"""Turn raw documents into training data: filter, deduplicate, decontaminate, encode.

Every stage takes ``(spark, docs, tables_dir)`` and works on all that the stage
before it kept.  All but the last return the columns of ``docs``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ballpark.llm import decontamination, line_dedup, quality_classifier, sentencepiece_codec, simhash
from ballpark.llm.jobs import tokenizer_file
from ballpark.llm.shared import table, written


def quality(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop the documents that the quality classifier rejects."""
    return quality_classifier.keep_good_documents(docs, table(spark, tables_dir, "labels"))


def lines(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Delete later copies of repeated runs of lines; every document stays, if need be with an empty text."""
    return line_dedup.deduplicate_lines(docs).select(docs.columns)


def near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep one document of each group of near-duplicates."""
    return simhash.keep_one_of_each_group(docs)


def benchmark(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop the documents that contain a benchmark item."""
    return decontamination.remove_leaked(docs, table(spark, tables_dir, "benchmark"))


def pieces(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Encode the texts into SentencePiece ids, with the second-best segmentation: ``doc_id, ids, score, runners_up, round_trip``."""
    model = sentencepiece_codec.Pieces.load(tokenizer_file("piece_bpe_32k.model"))
    return sentencepiece_codec.encode(docs, model, n_best=2)


STAGES = [("quality", quality), ("lines", lines), ("near_duplicates", near_duplicates), ("benchmark", benchmark), ("pieces", pieces)]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to ``documents``; each result is written to the shared folder and read back."""
    docs = table(spark, tables_dir, "documents")
    for name, stage in STAGES:
        docs = written(stage(spark, docs, tables_dir), name)
    return docs
