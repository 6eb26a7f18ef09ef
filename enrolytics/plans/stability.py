"""Demographic churn: biometric against demographic update volume per state.

A stability ratio under one means a state changes addresses and names more
often than it refreshes biometrics. Volumes are add-then-sum totals.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.arith import ratio
from ..operators.aggregate import non_null_keys, row_total_sum
from ..operators.ranking import asc, desc, top_k
from ..sources.feeds import BIOMETRIC, DEMOGRAPHIC, report_rows
from .sql_common import with_report


def stability_ratio(biometric: DataFrame, demographic: DataFrame) -> DataFrame:
    b = non_null_keys(report_rows(biometric, BIOMETRIC), ["state"]).groupBy("state").agg(
        row_total_sum(list(BIOMETRIC.measures), "biometric_volume"))
    d = non_null_keys(report_rows(demographic, DEMOGRAPHIC), ["state"]).groupBy("state").agg(
        row_total_sum(list(DEMOGRAPHIC.measures), "demographic_volume"))
    return b.join(d, "state").withColumn(
        "stability_ratio", ratio("biometric_volume", "demographic_volume"))


def stability_summary(ratios: DataFrame) -> DataFrame:
    return ratios.agg(F.count(F.lit(1)).alias("state_count"),
                      F.avg("stability_ratio").alias("mean_ratio"),
                      F.median("stability_ratio").alias("median_ratio"))


def high_churn_states(ratios: DataFrame, below: float = 1.0) -> DataFrame:
    low = ratios.where(F.col("stability_ratio") < below)
    ranked = top_k(low, [asc("stability_ratio"), asc("state")], None)
    return ranked.select("state", F.col("rank").cast("int"), "biometric_volume",
                         "demographic_volume", "stability_ratio")


def most_stable_states(ratios: DataFrame, k: int = 5) -> DataFrame:
    ranked = top_k(ratios, [desc("stability_ratio"), asc("state")], k)
    return ranked.select(F.col("rank").cast("int"), "state", "stability_ratio")


def stability_outliers(ratios: DataFrame, sigmas: float = 2.0) -> DataFrame:
    """States above mean + ``sigmas`` sample standard deviations (upper tail)."""
    threshold = ratios.select(
        F.avg("stability_ratio") + F.lit(sigmas) * F.stddev_samp("stability_ratio")).scalar()
    return ratios.select("state", "stability_ratio", threshold.alias("threshold")).where(
        F.col("stability_ratio") > F.col("threshold"))


RATIO_CTES = """
bv AS (
  SELECT state, coalesce(sum(bio_age_5_17 + bio_age_17_), 0) AS biometric_volume
  FROM b WHERE state IS NOT NULL GROUP BY state),
dv AS (
  SELECT state, coalesce(sum(demo_age_5_17 + demo_age_17_), 0) AS demographic_volume
  FROM d WHERE state IS NOT NULL GROUP BY state),
ratios AS (
  SELECT state, CAST(biometric_volume AS BIGINT) AS biometric_volume,
         CAST(demographic_volume AS BIGINT) AS demographic_volume,
         biometric_volume / nullif(demographic_volume, 0) AS stability_ratio
  FROM bv JOIN dv USING (state))"""

STABILITY_RATIO_SQL = with_report(RATIO_CTES + """
SELECT * FROM ratios""")

STABILITY_SUMMARY_SQL = with_report(RATIO_CTES + """
SELECT count(*) AS state_count, avg(stability_ratio) AS mean_ratio,
       median(stability_ratio) AS median_ratio
FROM ratios""")

HIGH_CHURN_STATES_SQL = with_report(RATIO_CTES + """
SELECT state, CAST(row_number() OVER (ORDER BY stability_ratio, state) AS INT) AS rank,
       biometric_volume, demographic_volume, stability_ratio
FROM ratios WHERE stability_ratio < 1.0""")

MOST_STABLE_STATES_SQL = with_report(RATIO_CTES + """
SELECT * FROM (
  SELECT CAST(row_number() OVER (ORDER BY stability_ratio DESC NULLS LAST, state) AS INT) AS rank,
         state, stability_ratio FROM ratios)
WHERE rank <= 5""")

STABILITY_OUTLIERS_SQL = with_report(RATIO_CTES + """,
t AS (SELECT avg(stability_ratio) + 2 * stddev_samp(stability_ratio) AS threshold FROM ratios)
SELECT state, stability_ratio, threshold FROM ratios, t WHERE stability_ratio > threshold""")
