"""From raw documents to packed training sequences.

Each stage takes (spark, docs, tables_dir), where ``docs`` is what the stage
before kept of the table ``documents``, and returns documents with the same
columns; the last returns packed pieces. ``run`` writes every stage's result to
the cluster's shared folder, so a lost executor never reaches back beyond it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from enrolytics.llm import (decontamination, near_duplicates, packing, secret_scan, toxicity)
from enrolytics.llm.storage import write_once

REJECT_TOXIC_FROM = 0.7


def _without(docs: DataFrame, dropped: DataFrame, name: str) -> DataFrame:
    """``docs`` without the ids in ``dropped``; rows without an id stay. The ids
    are written first, so that Spark knows their size when it plans the join."""
    return docs.join(write_once(dropped.select("doc_id").distinct(), name), "doc_id",
                     "left_anti").select(*docs.columns)


def drop_toxic(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents scored below REJECT_TOXIC_FROM by a model of the labels."""
    labels = spark.read.parquet(f"{tables_dir}/labels.parquet")
    model = toxicity.fit(docs, labels.where(~toxicity.held_out(F.col("doc_id"))))
    # The whole row travels in one column, whatever its own columns are called.
    scored = toxicity.score(docs.select("text", F.struct("*").alias("document")), model)
    return scored.where(F.col("toxicity") < REJECT_TOXIC_FROM).select("document.*")


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One document, that with the smallest id, of each group of near copies."""
    return _without(docs, near_duplicates.near_duplicates(docs).where("not kept"), "copies")


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that hold no passage of a benchmark item."""
    benchmark = spark.read.parquet(f"{tables_dir}/benchmark.parquet")
    return _without(docs, decontamination.benchmark_leaks(docs, benchmark), "leaks")


def mask_secrets(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """All documents, with secrets replaced by a mask and ``n_chars`` to match."""
    ratios = secret_scan.likelihood_ratios(secret_scan.labelled_strings(docs))
    masked = docs.withColumn("text", secret_scan.masked(F.col("text"), ratios))
    return masked.withColumn("n_chars", F.length("text").cast("long")).select(*docs.columns)


def pack_documents(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """The documents' places in sequences of 2,048 tokens."""
    return packing.pack(docs)


STAGES = [
    ("toxicity", drop_toxic),
    ("near_duplicates", drop_near_duplicates),
    ("decontamination", drop_benchmark_leaks),
    ("secrets", mask_secrets),
    ("packing", pack_documents),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to the table ``documents`` of ``tables_dir``."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = write_once(stage(spark, docs, tables_dir), name)
    return docs
