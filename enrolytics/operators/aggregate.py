"""Grouped sums, volumes and one-row summaries.

All sums skip NULL cells and an all-NULL group sums to 0. Rows with a NULL
key are left out of that grouping only, so a row with no district still
counts for its state. Every grouping runs as a partial aggregate before the
shuffle, which absorbs hot keys (one pincode may hold a large share of rows).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.arith import row_total


def non_null_keys(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    cond = None
    for k in keys:
        c = F.col(k).isNotNull()
        cond = c if cond is None else cond & c
    return df if cond is None else df.where(cond)


def sum_or_zero(c: str | Column, alias: str | None = None) -> Column:
    col = F.col(c) if isinstance(c, str) else c
    out = F.coalesce(F.sum(col), F.lit(0).cast("bigint"))
    return out.alias(alias or (c if isinstance(c, str) else "sum"))


def group_sum(df: DataFrame, keys: Sequence[str], cols: Sequence[str],
              extra: Sequence[Column] = ()) -> DataFrame:
    """One row per non-null key with each column's sum (sum-then-add rule)."""
    return non_null_keys(df, keys).groupBy(*keys).agg(
        *[sum_or_zero(c) for c in cols], *extra)


def volume(df: DataFrame, keys: Sequence[str], cols: Sequence[str], name: str) -> DataFrame:
    """One total per key: each column summed, then the sums added."""
    sums = group_sum(df, keys, cols)
    return sums.select(*keys, row_total(cols).alias(name))


def row_total_sum(cols: Sequence[str], alias: str) -> Column:
    """Sum over rows of the row totals (add-then-sum): a row with any NULL
    measure adds nothing."""
    return sum_or_zero(row_total(cols), alias)


def summary(df: DataFrame, col: str, prefix: str = "", suffix: str = "") -> DataFrame:
    """One row: non-null count, mean, exact median, sample sd, min and max.

    An empty input still gives one row, with count 0 and NULL statistics.
    Run this on aggregates (one row per state or district); the exact median
    buffers its group's values.
    """
    c = F.col(col)

    def name(stat: str) -> str:
        return f"{prefix}{stat}{suffix}"

    return df.agg(
        F.count(c).alias("state_count"),
        F.avg(c).alias(name("mean")),
        F.median(c).alias(name("median")),
        F.stddev_samp(c).alias(name("stddev")),
        F.min(c).alias(name("min")),
        F.max(c).alias(name("max")),
    )


def row_count(df: DataFrame) -> Column:
    """Feed rows: those of ``df``, or what its column ``reports`` counts where rows
    stand for several."""
    return F.sum("reports") if "reports" in df.columns else F.count(F.lit(1))


def mean_per_row(df: DataFrame, measure: str) -> Column:
    """Mean of ``measure`` over the feed rows that have it, see :func:`row_count`."""
    if "reports" not in df.columns:
        return F.avg(measure)
    return F.try_divide(F.sum(measure).cast("double"),
                        F.sum(F.when(F.col(measure).isNotNull(), F.col("reports"))))


def frequency(df: DataFrame, col: str, name: str = "row_count") -> DataFrame:
    """Rows per non-null value."""
    return df.where(F.col(col).isNotNull()).groupBy(col).agg(F.count(F.lit(1)).alias(name))


def whole_table(df: DataFrame, **stats: Column) -> dict[str, Column]:
    """Whole-table statistics of ``df`` as columns usable on any row.

    All statistics come from one aggregate, run once as a scalar subquery
    whose single row Spark hands to every task; no join is planned.
    """
    row = df.select(F.struct(*[c.alias(n) for n, c in stats.items()]).alias("_s")).scalar()
    return {n: row[n] for n in stats}
