"""Bounded samples for fitting models."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def sample_by_hash(rows: DataFrame, key: Column, size: int) -> DataFrame:
    """At most ``size`` distinct rows, those whose ``key`` has the smallest hash.

    The same rows are chosen however the table is partitioned. Only hashes are
    ranked at first, so that no task gathers the rows of all others; an empty
    table gives an empty sample.
    """
    order = F.xxhash64(key)
    cut = rows.select(order.alias("h")).distinct().orderBy("h").limit(size).agg(F.max("h"))
    last = F.lit(cut.first()[0])
    return rows.where(order <= last).distinct().orderBy(order).limit(size)
