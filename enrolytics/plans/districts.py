"""District performance: each district's enrolment against its state's median.

A district's total adds the three bands per row first; a row with any NULL
band adds nothing (the report's own rule). The state median and the best
district are windows partitioned by state over the district aggregate, so
the raw feed is shuffled once, by (state, district), after a partial
aggregate.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..operators.aggregate import non_null_keys, row_total_sum
from ..operators.ranking import asc, desc, label_best, ranked_lists
from ..sources.feeds import ENROLMENT, report_rows
from .sql_common import with_report

DISTRICT_KEYS = ["state", "district"]


def district_totals(enrolment: DataFrame) -> DataFrame:
    """Per (state, district): add-then-sum enrolment total."""
    rows = non_null_keys(report_rows(enrolment, ENROLMENT), DISTRICT_KEYS)
    return rows.groupBy(*DISTRICT_KEYS).agg(
        row_total_sum(list(ENROLMENT.measures), "total_enrolment"))


def district_deviation(enrolment: DataFrame) -> DataFrame:
    """Districts against their state's median district; best one labelled."""
    totals = district_totals(enrolment)
    by_state = Window.partitionBy("state")
    out = totals.withColumn(
        "state_median", F.median("total_enrolment").over(by_state).cast("double"))
    out = out.withColumn("deviation", F.col("total_enrolment") - F.col("state_median"))
    out = label_best(out, ["state"], [desc("deviation"), asc("district")], "district")
    return out.select("state", "district", "total_enrolment", "state_median",
                      "deviation", "label")


def district_summary(deviation: DataFrame) -> DataFrame:
    return deviation.agg(
        F.count(F.lit(1)).alias("district_count"),
        F.median("total_enrolment").cast("double").alias("median_total"),
        F.max("total_enrolment").alias("max_total"))


def district_extremes(deviation: DataFrame, k: int = 5) -> DataFrame:
    keys = [asc("state"), asc("district")]
    return ranked_lists(
        deviation,
        [("highest_total", [desc("total_enrolment"), *keys]),
         ("highest_deviation", [desc("deviation"), *keys]),
         ("lowest_total", [asc("total_enrolment"), *keys])],
        k, ["state", "district", "total_enrolment", "state_median", "deviation"])


DEVIATION_CTES = """
t AS (
  SELECT state, district,
         CAST(coalesce(sum(age_0_5 + age_5_17 + age_18_greater), 0) AS BIGINT) AS total_enrolment
  FROM e WHERE state IS NOT NULL AND district IS NOT NULL GROUP BY state, district),
m AS (
  SELECT *, CAST(median(total_enrolment) OVER (PARTITION BY state) AS DOUBLE) AS state_median
  FROM t),
deviation AS (
  SELECT state, district, total_enrolment, state_median,
         total_enrolment - state_median AS deviation,
         CASE WHEN row_number() OVER (PARTITION BY state ORDER BY
                   total_enrolment - state_median DESC NULLS LAST, district) = 1
              THEN district ELSE '' END AS label
  FROM m)"""

DISTRICT_DEVIATION_SQL = with_report(DEVIATION_CTES + """
SELECT * FROM deviation""")

DISTRICT_SUMMARY_SQL = with_report(DEVIATION_CTES + """
SELECT count(*) AS district_count, CAST(median(total_enrolment) AS DOUBLE) AS median_total,
       max(total_enrolment) AS max_total
FROM deviation""")

DISTRICT_EXTREMES_SQL = with_report(DEVIATION_CTES + """
SELECT * FROM (
  SELECT 'highest_total' AS list, CAST(row_number() OVER (
           ORDER BY total_enrolment DESC NULLS LAST, state, district) AS INT) AS rank,
         state, district, total_enrolment, state_median, deviation FROM deviation
  UNION ALL
  SELECT 'highest_deviation', CAST(row_number() OVER (
           ORDER BY deviation DESC NULLS LAST, state, district) AS INT),
         state, district, total_enrolment, state_median, deviation FROM deviation
  UNION ALL
  SELECT 'lowest_total', CAST(row_number() OVER (
           ORDER BY total_enrolment ASC NULLS LAST, state, district) AS INT),
         state, district, total_enrolment, state_median, deviation FROM deviation)
WHERE rank <= 5""")
