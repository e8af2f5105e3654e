"""Entry points: one function per job over a folder of tables, each taking ``(spark, tables_dir)``.

Model files of tokenizers are read from the folder that the environment
variable TOKENIZER_DIR names.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ballpark.llm import bm25_search, decontamination, html_text, language_id, line_dedup, pseudo_likelihood, quality_classifier, sentencepiece_codec, simhash, subvector_clusters, token_packing, toxicity, whitening
from ballpark.llm.shared import table


def tokenizer_file(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def benchmark_leaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every benchmark item that a document contains, with the share of its five-word shingles found there."""
    return decontamination.find_leaks(table(spark, tables_dir, "documents"), table(spark, tables_dir, "benchmark"))


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The language of every document, learned from two thirds of them."""
    return language_id.identify_languages(table(spark, tables_dir, "documents"))


def document_pieces(spark: SparkSession, tables_dir: str) -> DataFrame:
    """SentencePiece ids of every document, the second-best segmentation and how far it is behind, and whether decoding gives the text back."""
    pieces = sentencepiece_codec.Pieces.load(tokenizer_file("piece_bpe_32k.model"))
    encoded = sentencepiece_codec.encode(table(spark, tables_dir, "documents"), pieces, n_best=2)
    return encoded.select(
        "doc_id", "ids", F.size("ids").alias("n_pieces"), "score", "runners_up", (F.col("score") - F.get("runners_up", F.lit(0))["score"]).alias("margin"), "round_trip"
    )


def packed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents as byte-pair ids, packed into rows of 2,048."""
    encoder = token_packing.BytePairEncoder(tokenizer_file("byte_bpe_multi_50k.tiktoken"))
    return token_packing.pack_tokens(table(spark, tables_dir, "documents"), encoder, vocabulary=50_257, seq_len=2048, pad_id=50_256)


def similar_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten best BM25 matches among all documents for every document whose id is divisible by 20."""
    docs = table(spark, tables_dir, "documents")
    return bm25_search.search(docs, docs.where(F.col("doc_id") % 20 == 0))


def document_likelihoods(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Masked pseudo-log-likelihood of every document."""
    return pseudo_likelihood.score_documents(table(spark, tables_dir, "documents"))


def page_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The main text of every web page."""
    return html_text.extract_main_text(table(spark, tables_dir, "pages"))


def near_duplicate_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """SimHash fingerprint and near-duplicate group of every document."""
    return simhash.near_duplicates(table(spark, tables_dir, "documents"))


def documents_without_repeated_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document with later copies of repeated runs of lines removed."""
    return line_dedup.deduplicate_lines(table(spark, tables_dir, "documents"))


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality score of every document, learned from trusted good documents and unlabelled ones."""
    return quality_classifier.quality_scores(table(spark, tables_dir, "documents"), table(spark, tables_dir, "labels"))


def whitened_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every embedding on its four leading components, scaled to unit variance."""
    return whitening.whiten(table(spark, tables_dir, "embeddings"))


def document_toxicity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Toxicity score of every document, from a lexicon learned on three quarters of the labelled ones."""
    return toxicity.toxicity_scores(table(spark, tables_dir, "documents"), table(spark, tables_dir, "labels"))


def embedding_clusters(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cluster and exact squared distance of every embedding after ten rounds with eight centroids."""
    return subvector_clusters.cluster_vectors(table(spark, tables_dir, "embeddings"))
