"""The operators applied to a folder of tables, with the settings meant for production.

Every function takes a session and a folder that holds ``documents.parquet``,
``labels.parquet``, ``benchmark.parquet`` and ``embeddings.parquet``, and returns one DataFrame.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from studgrid.llm.centroids import cluster_vectors
from studgrid.llm.language_model import score_texts
from studgrid.llm.mixture import Mixture
from studgrid.llm.near_duplicates import near_duplicates
from studgrid.llm.passages import find_passages, words_hit
from studgrid.llm.private_data import replace_private_data
from studgrid.llm.quality import classify_quality
from studgrid.llm.repeated_passages import repeated_passages
from studgrid.llm.rules import filter_by_rules
from studgrid.llm.toxicity import score_toxicity
from studgrid.sources.tables import read_table

# The weights of the sources in the order of their names, repeated as often as needed.
SOURCE_WEIGHTS = [5.0, 2.0, 1.0]
SURROGATE_KEY = "corpus surrogates"


def _held_out(parts: int) -> Column:
    """Whether a document is kept from training: one in ``parts``, by a checksum of its id."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % parts == 0, F.lit(False))


def language_model_scores(spark: SparkSession, base: str) -> DataFrame:
    """Log-probabilities of all documents under a model of nine tenths of them."""
    scored = score_texts(read_table(spark, base, "documents").select("doc_id", "text"), ~_held_out(10))
    return scored.select("doc_id", _held_out(10).alias("held_out"), "n_tokens", "n_known", "train_tokens",
                         "base_score", "score")


def benchmark_contamination(spark: SparkSession, base: str) -> DataFrame:
    """How much of each document occurs in benchmark items, and in which."""
    found = find_passages(read_table(spark, base, "documents").select("doc_id", "text"), read_table(spark, base, "benchmark"))
    items = F.array_sort(F.array_distinct(F.transform("hits", lambda h: h["item"])))
    return found.select(
        "doc_id", "n_words", words_hit().alias("n_hit"), F.size(items).cast("long").alias("n_items"),
        F.sha2(F.array_join(items, ","), 256).alias("items_sha256"), (F.size("hits") > 0).alias("contaminated"), "hits")


def repeated_document_passages(spark: SparkSession, base: str) -> DataFrame:
    """Passages of 40 words or more that documents share, with small changes allowed."""
    return repeated_passages(read_table(spark, base, "documents"))


def documents_without_private_data(spark: SparkSession, base: str) -> DataFrame:
    """All documents, personal data and secrets replaced by surrogates."""
    return replace_private_data(read_table(spark, base, "documents"), SURROGATE_KEY)


def source_mixture(spark: SparkSession, base: str) -> DataFrame:
    """What a mixture of half as many words again as the corpus takes of each document."""
    mixed = Mixture(read_table(spark, base, "documents"), SOURCE_WEIGHTS).taken()
    return mixed.withColumnRenamed("id", "doc_id")


def document_quality(spark: SparkSession, base: str) -> DataFrame:
    """The expected grade of every document, and whether it is good enough to keep."""
    return classify_quality(read_table(spark, base, "documents"), read_table(spark, base, "labels")).select(
        "doc_id", "expected_grade", "p_good", "accepted")


def document_toxicity(spark: SparkSession, base: str) -> DataFrame:
    """The toxicity of every document, learned from the labels of four fifths of them."""
    scored = score_toxicity(read_table(spark, base, "documents").select("doc_id", "text"),
                            read_table(spark, base, "labels"), ~_held_out(5))
    return scored.select("doc_id", _held_out(5).alias("held_out"), "score", "predicted")


def near_duplicate_documents(spark: SparkSession, base: str) -> DataFrame:
    """The group of near copies of every document."""
    return near_duplicates(read_table(spark, base, "documents"))


def rule_filtered_documents(spark: SparkSession, base: str) -> DataFrame:
    """Rule counts of every document and whether it passes them and the forest."""
    return filter_by_rules(read_table(spark, base, "documents"), read_table(spark, base, "labels")).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "anomaly")


def embedding_clusters(spark: SparkSession, base: str) -> DataFrame:
    """The cluster of every embedding vector, of eight."""
    return cluster_vectors(read_table(spark, base, "embeddings"))
