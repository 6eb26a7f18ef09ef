"""The dashboard's cleaned feeds: typed, dated rows of the chosen drops.

Every dashboard page starts from these tables. Cleaning keeps one output
row per kept input row; nothing is de-duplicated, trimmed or case-folded.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ..functions.dates import parse_day_first
from ..sources.csv_drops import read_first_spelling
from ..sources.feeds import (BIOMETRIC, DEMOGRAPHIC, ENROLMENT, FEEDS, Feed, activity_lines,
                             dashboard_rows)
from .delivery import write_table
from .sql_common import with_dashboard


def clean_feed(raw: DataFrame, feed: Feed) -> DataFrame:
    """Dated rows of the feed's drops, in the feed's column order."""
    return dashboard_rows(raw, feed).select(*feed.columns)


def dated_rows(raw: DataFrame) -> DataFrame:
    """Rows with a real day, as ``DATE``."""
    return raw.withColumn("date", parse_day_first(raw["date"])).where("date is not null")


def load_csv_drops(spark: SparkSession, folder: str, out_path: str) -> DataFrame:
    """Load the CSV drops of all feeds below ``folder``, however deep, into one
    table of activity at ``out_path``, which must not exist yet.

    Drops are told apart by the words in their file names, and their columns by
    trimmed header name. The rules of the cleaned feeds apply: undated rows are
    dropped, and the second spelling of the enrolment drops counts only when the
    first has no dated row. Returns the written table.
    """
    clean = {name: read_first_spelling(spark, folder, feed, dated_rows)
             for name, feed in FEEDS.items()}
    return write_table(activity_lines(clean), out_path)


def ingest_sql(feed: Feed, view: str) -> str:
    return with_dashboard(f"""
out AS (SELECT {', '.join(feed.columns)} FROM {view})
SELECT * FROM out""")


INGEST_ENROLMENT_FEED_SQL = ingest_sql(ENROLMENT, "ie")
INGEST_BIOMETRIC_FEED_SQL = ingest_sql(BIOMETRIC, "ib")
INGEST_DEMOGRAPHIC_FEED_SQL = ingest_sql(DEMOGRAPHIC, "id")

# What loading all three feeds as CSV drops gives: the cleaned rows in one table,
# with empty text as NULL.
_TEXT = "nullif(state, '') AS state, nullif(district, '') AS district, nullif(pincode, '') AS pincode"
ACTIVITY_SQL = with_dashboard(f"""
out AS (
  SELECT 'enrolment' AS feed, date, {_TEXT}, age_0_5, age_5_17, age_18_greater,
         NULL::BIGINT AS bio_age_5_17, NULL::BIGINT AS bio_age_17_, NULL::BIGINT AS demo_age_5_17,
         NULL::BIGINT AS demo_age_17_, NULL::BIGINT AS operator_id, NULL::BIGINT AS station_id
  FROM ie
  UNION ALL
  SELECT 'biometric', date, {_TEXT}, NULL, NULL, NULL, bio_age_5_17, bio_age_17_, NULL, NULL,
         operator_id, station_id
  FROM ib
  UNION ALL
  SELECT 'demographic', date, {_TEXT}, NULL, NULL, NULL, NULL, NULL, demo_age_5_17, demo_age_17_,
         operator_id, NULL
  FROM id)
SELECT * FROM out""")
