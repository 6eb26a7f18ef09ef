"""The corpus operators applied to a folder of tables.

Each function takes (spark, tables_dir) and reads whole tables: documents
(doc_id, text), labels (doc_id, quality and toxic, 0 or 1), benchmark (item_id,
text), pages (page_id, url) and embeddings (vec_id, embedding, label).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from . import (decontamination, host_reputation, license_scan, near_duplicates, packing,
               repeated_text, resampling, secret_scan, tokenization, toxicity, vector_codes,
               vector_search)

URL_RULES = (("block", "net/"), ("allow", "example.net/en/"), ("block", "example.com/de/"),
             ("allow", "org/fr/"))


def _table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir}/{name}.parquet")


def token_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bytes and tokens of every document, and which ones exceed 1,024 tokens."""
    return tokenization.count_tokens(_table(spark, tables_dir, "documents"))


def packed_sequences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's place in training sequences of 2,048 tokens."""
    return packing.pack(_table(spark, tables_dir, "documents"))


def benchmark_leaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Documents that hold a benchmark item's passage, and the item."""
    return decontamination.benchmark_leaks(_table(spark, tables_dir, "documents"),
                                           _table(spark, tables_dir, "benchmark"))


def url_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whether to crawl each page: by URL_RULES, else by its host's reputation.

    A page's outcome is the quality label given under its id.
    """
    outcomes = _table(spark, tables_dir, "labels").select(
        F.col("doc_id").alias("page_id"), F.col("quality").alias("good"))
    return host_reputation.judge_urls(_table(spark, tables_dir, "pages"), outcomes, URL_RULES)


def repeats_removed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What is left of every document without strings an earlier one holds."""
    return repeated_text.remove_repeats(_table(spark, tables_dir, "documents"))


def near_duplicate_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's group of near copies, at 85 % of shared 3-word shingles."""
    return near_duplicates.near_duplicates(_table(spark, tables_dir, "documents"), words=3,
                                           percent=85)


def toxicity_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's toxicity, learned from labels that are not held out."""
    return toxicity.score_documents(_table(spark, tables_dir, "documents"),
                                    _table(spark, tables_dir, "labels"))


def nearest_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 20 nearest vectors of each one whose id is divisible by 20."""
    return vector_search.nearest(_table(spark, tables_dir, "embeddings"),
                                 F.col("vec_id") % 20 == 0)


def document_secrets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Passwords, keys and random-looking strings in every document."""
    return secret_scan.scan_documents(_table(spark, tables_dir, "documents"))


def benchmark_like_sample(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's weight by single words as in the benchmark texts, and the
    ranks of the tenth that is drawn."""
    return resampling.importance_ranks(_table(spark, tables_dir, "documents"),
                                       _table(spark, tables_dir, "benchmark"))


def vector_codes_of_four_bytes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every vector as four bytes, with what that loses."""
    return vector_codes.codes_with_label_errors(
        *vector_codes.compress(_table(spark, tables_dir, "embeddings")))


def document_licenses(spark: SparkSession, tables_dir: str) -> DataFrame:
    """License phrases and notices in every document."""
    return license_scan.notice_digests(
        license_scan.license_notices(_table(spark, tables_dir, "documents")))
