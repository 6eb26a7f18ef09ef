"""Data viewer pages and the chart builder's tables.

``browse_page`` numbers the cleaned rows in the full viewer order without a
global sort: groups of rows are counted level by level, and only the groups
that overlap the requested page are refined further.

``explore_xy`` returns what a chart of one column against another needs:
raw pairs for line and scatter charts, per-x totals for bars, counts for
histograms. ``measure_bars`` has the bars of every measure of all feeds.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..functions.dates import iso_date
from ..operators.ranking import asc
from ..operators.stats import histogram
from ..session import materialize
from ..sources.feeds import ENROLMENT, FEEDS, IDENTIFIER_COLUMNS, Feed, measure_columns
from .sql_common import with_dashboard

PAGE_SIZE = 100


def page_order(feed: Feed) -> list[str]:
    return ["date", "state", "district", "pincode", *feed.measures, "source_file", "loaded_at"]


def page_levels(feed: Feed) -> list[list[str]]:
    """The viewer order split into narrowing levels of key columns."""
    return [["date", "state"], ["district", "pincode"], list(feed.measures),
            ["source_file", "loaded_at"]]


def _null_safe_match(left: list[str], right: list[str]):
    cond = None
    for a, b in zip(left, right):
        e = F.col(a).eqNullSafe(F.col(b))
        cond = e if cond is None else cond & e
    return cond


def browse_page(clean: DataFrame, feed: Feed = ENROLMENT, page: int = 1,
                size: int = PAGE_SIZE) -> DataFrame:
    """Rows ``(page - 1) * size + 1`` to ``page * size`` of the cleaned feed,
    numbered in the full viewer order; a page past the end is empty.

    The order is split into levels of key columns. At each level the rows
    inside the groups found so far are counted per finer group; a running sum
    of the counts within each parent gives every group its starting offset,
    and only groups overlapping the page are kept (at most ``size`` of them,
    written to the checkpoint folder), to be split by the next level. At the
    last level a group is a set of identical rows, and the page's share is
    generated from its count, so repeated rows and hot keys never land in one
    sort: they collapse in partial aggregates.
    """
    if page < 1 or size < 1:
        raise ValueError("page and size start at 1")
    first, last = (page - 1) * size, page * size
    order = page_order(feed)
    levels = page_levels(feed)
    prefix: list[str] = []
    groups = None
    for level in levels:
        scope = _within(clean, groups, prefix)
        keys = prefix + level
        counts = scope.groupBy(*keys, "_base").agg(F.count(F.lit(1)).alias("_n"))
        frame = (Window.partitionBy(*prefix) if prefix else Window).orderBy(
            *[asc(c) for c in level]).rowsBetween(Window.unboundedPreceding, -1)
        offsets = counts.withColumn(
            "_start", F.col("_base") + F.coalesce(F.sum("_n").over(frame), F.lit(0)))
        groups = materialize(offsets.where(
            (F.col("_start") < last) & (F.col("_start") + F.col("_n") > first)).drop("_base"))
        prefix = keys
    lo = F.greatest(F.col("_start") + 1, F.lit(first + 1))
    hi = F.least(F.col("_start") + F.col("_n"), F.lit(last))
    rows = groups.select(*prefix, F.explode(F.sequence(lo, hi)).alias("row_number"))
    return rows.select(F.col("row_number").cast("bigint"), iso_date(F.col("date")).alias("date"),
                       *order[1:])


def _within(clean: DataFrame, groups: DataFrame | None, prefix: list[str]) -> DataFrame:
    """Rows of ``clean`` inside ``groups`` (all rows when None), each with its
    group's starting offset as ``_base``."""
    if groups is None:
        return clean.withColumn("_base", F.lit(0).cast("bigint"))
    # At most ``size`` groups overlap one page, so this side is small.
    parents = groups.select(*[F.col(c).alias(f"_p_{c}") for c in prefix],
                            F.col("_start").alias("_base"))
    matched = clean.join(F.broadcast(parents),
                         _null_safe_match(prefix, [f"_p_{c}" for c in prefix]))
    return matched.drop(*[f"_p_{c}" for c in prefix])


_KINDS_BY_X = {"date": ("line", "bar", "scatter"), "numeric": ("scatter", "histogram"),
               "other": ("bar", "scatter", "histogram")}


def explore_xy(clean: DataFrame, x: str, y: str, kind: str, bins: int = 15) -> DataFrame:
    """The chart builder's table for column ``x`` against measure ``y``, over
    all rows."""
    if x == y:
        raise ValueError("x and y must be different columns")
    fields = {f.name: f.dataType for f in clean.schema.fields}
    if "pincode" in x.lower() or x not in fields:
        raise ValueError(f"{x!r} cannot be an x axis")
    if y not in fields or not isinstance(fields[y], T.NumericType) or \
            y.lower() in IDENTIFIER_COLUMNS:
        raise ValueError(f"{y!r} is not a measure")
    x_type = ("date" if isinstance(fields[x], (T.DateType, T.TimestampType)) else
              "numeric" if isinstance(fields[x], T.NumericType) else "other")
    if kind not in _KINDS_BY_X[x_type]:
        raise ValueError(f"a {x_type} x axis allows {_KINDS_BY_X[x_type]}, not {kind!r}")
    if kind in ("line", "scatter"):
        return clean.select(x, y)
    if kind == "bar":
        return clean.groupBy(x).agg(F.sum(y).alias(y))
    if x_type == "numeric":
        return histogram(clean.select(F.lit(x).alias("column"), x), ["column"], x, bins,
                         max_groups=1)
    return clean.groupBy(x).agg(F.count(F.lit(1)).alias("count"))


def measure_bars(clean: dict[str, DataFrame], x: str = "state") -> DataFrame:
    """Per feed, measure and value of column ``x``, the measure's total: every bar
    chart over ``x`` at once, with one reading of each feed."""
    parts = []
    for name, df in clean.items():
        measures = measure_columns(df)
        sums = df.groupBy(x).agg(*(F.sum(m).alias(m) for m in measures))
        parts.append(sums.unpivot([x], measures, "measure", "total").select(
            F.lit(name).alias("feed"), "measure", x, "total"))
    return reduce(DataFrame.unionByName, parts)


BROWSE_PAGE_SQL = with_dashboard("""
o AS (
  SELECT CAST(row_number() OVER (ORDER BY date ASC NULLS LAST, state ASC NULLS LAST,
             district ASC NULLS LAST, pincode ASC NULLS LAST, age_0_5 ASC NULLS LAST,
             age_5_17 ASC NULLS LAST, age_18_greater ASC NULLS LAST,
             source_file ASC NULLS LAST, loaded_at ASC NULLS LAST) AS BIGINT) AS row_number,
         strftime(date, '%Y-%m-%d') AS date, state, district, pincode, age_0_5, age_5_17,
         age_18_greater, source_file, loaded_at
  FROM ie)
SELECT * FROM o WHERE row_number BETWEEN 1 AND 100""")

# Every measure of every feed summed per state.
MEASURE_BARS_SQL = with_dashboard(",\n".join(
    f"{view}_bars AS (UNPIVOT (SELECT '{feed}' AS feed, state, "
    + ", ".join(f"coalesce(CAST(sum({m}) AS BIGINT), -1) AS {m}" for m in FEEDS[feed].measures)
    + f" FROM {view} GROUP BY state) ON {', '.join(FEEDS[feed].measures)}"
    " INTO NAME measure VALUE total)"
    for feed, view in (("enrolment", "ie"), ("biometric", "ib"), ("demographic", "id"))) + """
SELECT feed, measure, state, nullif(total, -1) AS total
FROM (FROM ie_bars UNION ALL FROM ib_bars UNION ALL FROM id_bars)""")
