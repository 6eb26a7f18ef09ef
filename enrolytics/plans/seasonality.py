"""Seasonality: mean count per record by calendar month, years pooled.

Dates must be strict ``d-M-yyyy``; other rows are dropped. The profile is a
grouping by month number (at most twelve groups per feed), so the whole feed
collapses in the partial aggregate before any shuffle.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..functions.arith import band
from ..functions.dates import parse_day_month_year
from ..operators.aggregate import mean_per_row
from ..sources.feeds import BIOMETRIC, ENROLMENT, report_rows
from .sql_common import PARSE_DMY, with_dashboard, with_report

# (feed, measure) pairs of the profile, in report order.
PROFILE_MEASURES = (("biometric", "bio_age_5_17"), ("biometric", "bio_age_17_"),
                    ("enrolment", "age_0_5"), ("enrolment", "age_18_greater"))
SUMMARY_MEASURES = (("biometric", "bio_age_5_17"), ("enrolment", "age_0_5"))


def monthly_means(feed_rows: DataFrame, feed: str, measures: list[str]) -> DataFrame:
    """(feed, measure, month_num, month_name, avg_per_record) for one feed.

    Date text is parsed strictly as ``d-M-yyyy``; an already parsed ``DATE``
    column (a cleaned feed) is used as it is.
    """
    is_date = isinstance(feed_rows.schema["date"].dataType, T.DateType)
    day = F.col("date") if is_date else parse_day_month_year(F.col("date"))
    dated = feed_rows.withColumn("day", day).where(F.col("day").isNotNull())
    per_month = dated.groupBy(F.month("day").alias("month_num")).agg(
        *[mean_per_row(dated, m).alias(m) for m in measures])
    long = per_month.unpivot(["month_num"], measures, "measure", "avg_per_record")
    name = F.date_format(F.make_date(F.lit(2000), F.col("month_num"), F.lit(1)), "MMMM")
    return long.select(F.lit(feed).alias("feed"), "measure",
                       F.col("month_num").cast("int").alias("month_num"),
                       name.alias("month_name"), F.col("avg_per_record").cast("double"))


def monthly_profile(enrolment: DataFrame, biometric: DataFrame,
                    select_rows: bool = True) -> DataFrame:
    """Monthly means of the profile measures; ``select_rows=False`` takes the
    frames as already chosen (cleaned feeds)."""
    bio = report_rows(biometric, BIOMETRIC) if select_rows else biometric
    enr = report_rows(enrolment, ENROLMENT) if select_rows else enrolment
    parts = [
        monthly_means(bio, "biometric", [m for f, m in PROFILE_MEASURES if f == "biometric"]),
        monthly_means(enr, "enrolment", [m for f, m in PROFILE_MEASURES if f == "enrolment"]),
    ]
    return reduce(lambda a, b: a.unionByName(b), parts)


def dashboard_monthly_profile(enrolment: DataFrame, biometric: DataFrame) -> DataFrame:
    """The dashboard's seasonality page: the same monthly means over the
    cleaned feeds (every accepted date format, chosen drop spelling)."""
    return monthly_profile(enrolment, biometric, select_rows=False)


def seasonality_summary(profile: DataFrame,
                        pairs: tuple[tuple[str, str], ...] = SUMMARY_MEASURES) -> DataFrame:
    """Peak and low month, mean monthly level and peak-to-mean factor.

    Ties between months go to the earlier month.
    """
    wanted = None
    for feed, measure in pairs:
        c = (F.col("feed") == feed) & (F.col("measure") == measure)
        wanted = c if wanted is None else wanted | c
    rows = profile.where(wanted & F.col("avg_per_record").isNotNull())
    v = F.col("avg_per_record")
    s = rows.groupBy("feed", "measure").agg(
        F.min_by("month_name", F.struct(-v, F.col("month_num"))).alias("peak_month"),
        F.max(v).alias("peak_value"),
        F.min_by("month_name", F.struct(v, F.col("month_num"))).alias("low_month"),
        F.min(v).alias("low_value"),
        F.avg(v).alias("mean_monthly"))
    s = s.withColumn("factor", F.when(F.col("mean_monthly") > 0,
                                      F.col("peak_value") / F.col("mean_monthly"))
                     .otherwise(F.lit(0.0)))
    return s.withColumn("label", band("factor", [(1.5, "Highly Seasonal")], "Stable Demand"))


PROFILE_CTES = f"""
bd AS (SELECT {PARSE_DMY('date')} AS day, bio_age_5_17, bio_age_17_ FROM b),
ed AS (SELECT {PARSE_DMY('date')} AS day, age_0_5, age_18_greater FROM e),
bm AS (
  SELECT CAST(month(day) AS INT) AS month_num, avg(bio_age_5_17) AS bio_age_5_17,
         avg(bio_age_17_) AS bio_age_17_
  FROM bd WHERE day IS NOT NULL GROUP BY 1),
em AS (
  SELECT CAST(month(day) AS INT) AS month_num, avg(age_0_5) AS age_0_5,
         avg(age_18_greater) AS age_18_greater
  FROM ed WHERE day IS NOT NULL GROUP BY 1),
profile AS (
  SELECT 'biometric' AS feed, 'bio_age_5_17' AS measure, month_num,
         monthname(make_date(2000, month_num, 1)) AS month_name,
         CAST(bio_age_5_17 AS DOUBLE) AS avg_per_record FROM bm
  UNION ALL
  SELECT 'biometric', 'bio_age_17_', month_num, monthname(make_date(2000, month_num, 1)),
         CAST(bio_age_17_ AS DOUBLE) FROM bm
  UNION ALL
  SELECT 'enrolment', 'age_0_5', month_num, monthname(make_date(2000, month_num, 1)),
         CAST(age_0_5 AS DOUBLE) FROM em
  UNION ALL
  SELECT 'enrolment', 'age_18_greater', month_num, monthname(make_date(2000, month_num, 1)),
         CAST(age_18_greater AS DOUBLE) FROM em)"""

MONTHLY_PROFILE_SQL = with_report(PROFILE_CTES + """
SELECT * FROM profile""")

SEASONALITY_SUMMARY_SQL = with_report(PROFILE_CTES + """,
p AS (
  SELECT * FROM profile
  WHERE avg_per_record IS NOT NULL
    AND ((feed = 'biometric' AND measure = 'bio_age_5_17')
      OR (feed = 'enrolment' AND measure = 'age_0_5'))),
s AS (
  SELECT feed, measure,
         arg_min(month_name, (-avg_per_record, month_num)) AS peak_month,
         max(avg_per_record) AS peak_value,
         arg_min(month_name, (avg_per_record, month_num)) AS low_month,
         min(avg_per_record) AS low_value,
         avg(avg_per_record) AS mean_monthly
  FROM p GROUP BY feed, measure)
SELECT *, CASE WHEN mean_monthly > 0 THEN peak_value / mean_monthly ELSE 0.0 END AS factor,
       CASE WHEN (CASE WHEN mean_monthly > 0 THEN peak_value / mean_monthly ELSE 0.0 END) > 1.5
            THEN 'Highly Seasonal' ELSE 'Stable Demand' END AS label
FROM s""")

DASHBOARD_MONTHLY_PROFILE_SQL = with_dashboard(PROFILE_CTES.replace(
    f"bd AS (SELECT {PARSE_DMY('date')} AS day, bio_age_5_17, bio_age_17_ FROM b)",
    "bd AS (SELECT date AS day, bio_age_5_17, bio_age_17_ FROM ib)").replace(
    f"ed AS (SELECT {PARSE_DMY('date')} AS day, age_0_5, age_18_greater FROM e)",
    "ed AS (SELECT date AS day, age_0_5, age_18_greater FROM ie)") + """
SELECT * FROM profile""")
