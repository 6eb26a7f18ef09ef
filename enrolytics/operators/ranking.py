"""Top-k lists, best-per-group labels and ordinal ids.

A ranked list is a ``row_number`` over one ordering, cut at ``k``. Spark plans
this as a per-partition group limit before the single-partition exchange, so
at most ``k`` rows per input partition move, however large the input is.
Ties are always broken by the key columns, ascending, so results repeat.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def desc(c: str) -> Column:
    return F.col(c).desc_nulls_last()


def asc(c: str) -> Column:
    return F.col(c).asc_nulls_last()


def top_k(df: DataFrame, order: Sequence[Column], k: int | None,
          rank_col: str = "rank") -> DataFrame:
    """Rows numbered from 1 in ``order``; only the first ``k`` kept (all when None)."""
    ranked = df.withColumn(rank_col, F.row_number().over(Window.orderBy(*order)))
    return ranked if k is None else ranked.where(F.col(rank_col) <= k)


def ranked_lists(df: DataFrame, lists: Sequence[tuple[str, Sequence[Column]]], k: int,
                 columns: Sequence[str], list_col: str = "list",
                 rank_col: str = "rank") -> DataFrame:
    """Several top-k lists over one table, stacked with ``list`` and ``rank``."""
    parts = [
        top_k(df, order, k, rank_col).select(
            F.lit(name).alias(list_col), F.col(rank_col).cast("int").alias(rank_col),
            *columns)
        for name, order in lists
    ]
    return reduce(lambda a, b: a.unionByName(b), parts)


def label_best(df: DataFrame, keys: Sequence[str], order: Sequence[Column],
               label_from: str, label_col: str = "label") -> DataFrame:
    """Name exactly one row per group (the first in ``order``); others get ''."""
    w = Window.partitionBy(*keys).orderBy(*order)
    return df.withColumn(
        label_col,
        F.when(F.row_number().over(w) == 1, F.col(label_from)).otherwise(F.lit("")))
