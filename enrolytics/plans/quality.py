"""Load quality of the landed feeds, per drop.

Feeds are landed as sent, so the dashboard's cleaning silently loses rows
whose date is not a real day, and nothing removes the two kinds of repeated
rows the delivery process produces: exact copies inside one drop, and
re-deliveries, where a later drop repeats a line an earlier drop already
brought. This report counts all of these per drop so the cleaning rules and
the senders can be monitored.

A *line* is a row without its ``source_file`` and ``loaded_at``; a *drop*
is one ``source_file`` (its rows carry their own ``loaded_at``). A line is
first delivered by the drop holding its earliest copy, by ``loaded_at`` and
then file name. Each row of a drop falls in exactly one of:

* ``new_rows``: the first copy in the drop of a line this drop first delivered;
* ``redelivered_rows``: the first copy in the drop of a line another drop
  delivered earlier;
* ``exact_repeat_rows``: any further copy of a line inside the same drop.

``undated_rows`` (date text not a real day in an accepted shape) and
``dashboard_rows`` (rows the dashboard's cleaned feed keeps) cut across them.

Plan: each feed's rows are dealt out by line once. Grouping them by (line, drop)
and numbering a line's deliveries, at most one row per drop, then need no further
shuffle. Few rows repeat, so grouping before the shuffle would hold nearly all
rows of a split in memory and save little.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.dates import parse_day_first
from ..sources.feeds import FEEDS, Feed, dashboard_word, feed_schema, file_name
from .sql_common import DASHBOARD_CTES, FILE_NAME, PARSE_DAY_FIRST

DROP_KEYS = ["source_file", "loaded_at"]  # columns that say where and when a row landed
QUALITY_COLUMNS = ["feed", "source_file", "first_loaded_at", "last_loaded_at", "rows",
                   "undated_rows", "exact_repeat_rows", "redelivered_rows", "new_rows",
                   "dashboard_rows"]


def drop_quality(raw: DataFrame, feed: Feed) -> DataFrame:
    """Per drop of one landed feed: the row counts described above."""
    lines = [c for c in raw.columns if c not in DROP_KEYS]
    copies = raw.repartition(*lines).groupBy(*lines, "source_file").agg(
        F.count(F.lit(1)).alias("_n"), F.min("loaded_at").alias("_t"),
        F.max("loaded_at").alias("_t_last"))
    undated = parse_day_first(F.col("date")).isNull()
    delivery = F.row_number().over(Window.partitionBy(*lines).orderBy("_t", "source_file"))
    out = copies.withColumn("_delivery", delivery).groupBy("source_file").agg(
        F.min("_t").alias("first_loaded_at"), F.max("_t_last").alias("last_loaded_at"),
        F.sum("_n").alias("rows"),
        F.count(F.lit(1)).alias("_lines"),
        F.sum(F.when(undated, F.col("_n")).otherwise(0)).alias("undated_rows"),
        F.count_if(F.col("_delivery") == 1).alias("new_rows"))
    dated = raw.where(parse_day_first(F.col("date")).isNotNull())
    word = dashboard_word(dated, feed)
    kept = F.when(file_name().contains(word), F.col("rows") - F.col("undated_rows"))
    return out.select(
        F.lit(feed.name).alias("feed"), "source_file", "first_loaded_at", "last_loaded_at",
        "rows", "undated_rows",
        (F.col("rows") - F.col("_lines")).alias("exact_repeat_rows"),
        (F.col("_lines") - F.col("new_rows")).alias("redelivered_rows"),
        "new_rows",
        F.coalesce(kept, F.lit(0).cast("bigint")).alias("dashboard_rows"))


def feed_quality(raws: dict[str, DataFrame]) -> DataFrame:
    """Per feed and drop: rows, undated rows, exact repeats, re-deliveries,
    new lines and rows the dashboard keeps."""
    parts = [drop_quality(df, FEEDS[name]) for name, df in raws.items()]
    return reduce(lambda a, b: a.unionByName(b), parts).select(*QUALITY_COLUMNS)


def _feed_quality_sql(feed: Feed, kept_word: str) -> str:
    lines = [f.name for f in feed_schema(feed).fields if f.name not in DROP_KEYS]
    cols = ", ".join(lines)
    t = feed.name[0]
    return f"""
q{t}_copies AS (
  SELECT {cols}, source_file, count(*) AS n, min(loaded_at) AS t, max(loaded_at) AS t_last
  FROM {feed.table} GROUP BY ALL),
q{t}_ranked AS (
  SELECT *, row_number() OVER (PARTITION BY {cols} ORDER BY t, source_file) AS k
  FROM q{t}_copies),
q{t} AS (
  SELECT '{feed.name}' AS feed, source_file, min(t) AS first_loaded_at,
         max(t_last) AS last_loaded_at, sum(n) AS rows,
         sum(CASE WHEN {PARSE_DAY_FIRST('date')} IS NULL THEN n ELSE 0 END) AS undated_rows,
         sum(n) - count(*) AS exact_repeat_rows,
         count(*) FILTER (WHERE k > 1) AS redelivered_rows,
         count(*) FILTER (WHERE k = 1) AS new_rows,
         CASE WHEN contains({FILE_NAME}, {kept_word})
              THEN sum(n) - sum(CASE WHEN {PARSE_DAY_FIRST('date')} IS NULL THEN n ELSE 0 END)
              ELSE 0 END AS dashboard_rows
  FROM q{t}_ranked, e_has_primary GROUP BY source_file, e_has_primary.yes)"""


FEED_QUALITY_SQL = f"""WITH {DASHBOARD_CTES},
{_feed_quality_sql(FEEDS['enrolment'],
                   "CASE WHEN e_has_primary.yes THEN 'enrolment' ELSE 'enrollment' END")},
{_feed_quality_sql(FEEDS['biometric'], "'biometric'")},
{_feed_quality_sql(FEEDS['demographic'], "'demographic'")}
SELECT * FROM qe UNION ALL SELECT * FROM qb UNION ALL SELECT * FROM qd"""
