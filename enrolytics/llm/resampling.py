"""Documents drawn in proportion to how much they read like a target corpus.

Runs of words are hashed into buckets, and each bucket's share of the target is
weighed against its share of all documents. A document's weight is the mean
over its runs. Adding Gumbel noise to the weights and taking the highest sums
draws without replacement, with odds that follow the weights.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator
from zlib import crc32

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from .byte_words import utf8, words_in
from .storage import write_once


def run_hashes(words: list[bytes], longest: int) -> Counter:
    """How often each crc32 occurs among the runs of 1 to ``longest`` words,
    joined by one blank. A run's hash seeds that of the run one word longer."""
    hashes = list(map(crc32, words))
    counts = Counter(hashes)
    spaced = [b" " + w for w in words] if longest > 1 else []
    for more in range(1, longest):
        hashes = list(map(crc32, spaced[more:], hashes))
        counts.update(hashes)
    return counts


def bucket_counts(texts: DataFrame, longest: int, buckets: int) -> np.ndarray:
    """Runs of all ``texts`` in each bucket. A task hands on one row a bucket,
    so what reaches the driver has a fixed size."""

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total: Counter = Counter()
        for batch in batches:
            for text in batch["text"]:
                for run, n in run_hashes(words_in(text), longest).items():
                    total[run % buckets] += n
        yield pd.DataFrame(list(total.items()), columns=["bucket", "n"], dtype="int64")

    counted = texts.select(utf8().alias("text")).mapInPandas(count, "bucket long, n long")
    out = np.zeros(buckets, dtype=np.int64)
    for row in counted.groupBy("bucket").agg(F.sum("n").alias("n")).collect():
        out[row["bucket"]] = row["n"]
    return out


def bucket_gains(source: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Thousandths of the log ratio of each bucket's share in the target to that
    in the source, one added to every count; rounded down."""
    size, s_all, t_all = len(source), float(source.sum()), float(target.sum())
    return np.array([math.floor(1000 * math.log((t + 1.0) * (s_all + size)
                                                / ((s + 1.0) * (t_all + size))))
                     for s, t in zip(source.tolist(), target.tolist())], dtype=np.int64)


def gumbel_noise(key: Column, seed: int) -> Column:
    """Thousandths of a Gumbel draw fixed by ``key`` and ``seed``, rounded down."""
    text = F.concat(F.lit(f"{seed}:"), F.coalesce(key.cast("string"), F.lit("")))
    h = F.conv(F.substring(F.sha2(text, 256), 1, 8), 16, 10).cast("double")
    return F.floor(F.lit(-1000.0) * F.log(-F.log((h + 0.5) / F.lit(4294967296.0))))


def _positions(rows: DataFrame, order: list[Column]) -> DataFrame:
    """``rows`` with ``position``, from 1, in the given order. Tasks sort ranges
    of rows; a range's place follows from the sizes of those before it."""
    placed = write_once(rows.orderBy(*order).select(
        "*", F.spark_partition_id().alias("_range"),
        F.monotonically_increasing_id().alias("_id")), "ordered")
    before = Window.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    ranges = placed.groupBy("_range").agg(F.count("*").alias("n"), F.min("_id").alias("_first"))
    # One row for each range, however many rows there are.
    offsets = ranges.select("_range", (F.coalesce(F.sum("n").over(before), F.lit(0))
                                       - F.col("_first") + 1).alias("_offset"))
    return placed.join(F.broadcast(offsets), "_range").withColumn(
        "position", F.col("_id") + F.col("_offset")).drop("_range", "_id", "_offset")


def importance_ranks(docs: DataFrame, target: DataFrame, longest: int = 1, buckets: int = 10_000,
                     percent: int = 10, least_words: int = 20, seed: int = 2024) -> DataFrame:
    """Per row of ``docs``: ``doc_id``, ``n_features`` (its runs of words),
    ``weight``, ``score`` (weight plus noise) and ``rank`` among the drawn ones.

    ``percent`` of the documents with at least ``least_words`` words are drawn,
    the highest scores first, ties to the smaller id; the others' rank is NULL.
    A NULL or empty text has no features and weight 0. Repeated rows are drawn
    each on its own; rows without an id share their noise and come last among
    ties. Further columns are not used, and an empty table gives an empty
    result. An empty target weighs documents by how rare their words are.
    """
    gains = bucket_gains(bucket_counts(docs, longest, buckets),
                         bucket_counts(target, longest, buckets)).tolist()

    @F.pandas_udf("n_words long, n_features long, weight long")
    def weigh(texts: pd.Series) -> pd.DataFrame:
        rows = []
        for text in texts:
            words = words_in(text)
            runs = run_hashes(words, longest)
            n = runs.total()
            gain = sum(gains[run % buckets] * k for run, k in runs.items())
            rows.append((len(words), n, gain // n if n else 0))
        return pd.DataFrame(rows, columns=["n_words", "n_features", "weight"])

    weighed = docs.select("doc_id", weigh(utf8()).alias("w")).select("doc_id", "w.*")
    scored = write_once(weighed.select(
        "doc_id", "n_features", "weight",
        (F.col("weight") + gumbel_noise(F.col("doc_id"), seed)).alias("score"),
        (F.col("n_words") >= least_words).alias("eligible")), "scored")
    drawn = scored.where("eligible").count() * percent // 100
    ranked = _positions(scored, [F.desc("eligible"), F.desc("score"), F.asc_nulls_last("doc_id")])
    return ranked.select("doc_id", "n_features", "weight", "score",
                         F.when(F.col("position") <= drawn, F.col("position")).alias("rank"))


def drawn_documents(docs: DataFrame, ranks: DataFrame) -> DataFrame:
    """The rows of ``docs``, with all their columns, whose id was drawn."""
    return docs.join(ranks.where("rank is not null").select("doc_id"), "doc_id", "left_semi")
