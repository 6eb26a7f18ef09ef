"""Mandatory biometric update compliance per state.

Children must refresh their biometrics between ages 5 and 17; the share of a
state's biometric updates that are such child updates measures compliance.
The report reads every biometric row, dates unchecked.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.arith import pct, row_total
from ..operators.aggregate import group_sum, summary
from ..operators.ranking import asc, desc, ranked_lists
from ..sources.feeds import BIOMETRIC, report_rows
from .sql_common import with_report


def biometric_compliance(biometric: DataFrame) -> DataFrame:
    """Per state: band sums, total, compliance share and the national average.

    The national average is the plain mean of the states' shares, computed
    once as a scalar subquery over the per-state aggregate.
    """
    measures = list(BIOMETRIC.measures)
    sums = group_sum(report_rows(biometric, BIOMETRIC), ["state"], measures)
    per_state = sums.select("state", *measures, row_total(measures).alias("total_updates"))
    per_state = per_state.withColumn("compliance_pct", pct("bio_age_5_17", "total_updates"))
    national = per_state.select(F.avg("compliance_pct")).scalar()
    return per_state.withColumn("national_avg_pct", national)


def compliance_summary(compliance: DataFrame) -> DataFrame:
    return summary(compliance, "compliance_pct", suffix="_pct")


def compliance_extremes(compliance: DataFrame, k: int = 5) -> DataFrame:
    return ranked_lists(
        compliance,
        [("top", [desc("compliance_pct"), asc("state")]),
         ("bottom", [asc("compliance_pct"), asc("state")])],
        k, ["state", "compliance_pct", "total_updates"])


COMPLIANCE_CTES = """
s AS (
  SELECT state, coalesce(sum(bio_age_5_17), 0) AS bio_age_5_17,
         coalesce(sum(bio_age_17_), 0) AS bio_age_17_
  FROM b WHERE state IS NOT NULL GROUP BY state),
c AS (
  SELECT state, CAST(bio_age_5_17 AS BIGINT) AS bio_age_5_17,
         CAST(bio_age_17_ AS BIGINT) AS bio_age_17_,
         CAST(bio_age_5_17 + bio_age_17_ AS BIGINT) AS total_updates,
         bio_age_5_17 / nullif(bio_age_5_17 + bio_age_17_, 0) * 100 AS compliance_pct
  FROM s),
compliance AS (
  SELECT *, (SELECT avg(compliance_pct) FROM c) AS national_avg_pct FROM c)"""

BIOMETRIC_COMPLIANCE_SQL = with_report(COMPLIANCE_CTES + """
SELECT * FROM compliance""")

COMPLIANCE_SUMMARY_SQL = with_report(COMPLIANCE_CTES + """
SELECT count(compliance_pct) AS state_count, avg(compliance_pct) AS mean_pct,
       median(compliance_pct) AS median_pct, stddev_samp(compliance_pct) AS stddev_pct,
       min(compliance_pct) AS min_pct, max(compliance_pct) AS max_pct
FROM compliance""")

COMPLIANCE_EXTREMES_SQL = with_report(COMPLIANCE_CTES + """
SELECT * FROM (
  SELECT 'top' AS list,
         CAST(row_number() OVER (ORDER BY compliance_pct DESC NULLS LAST, state) AS INT) AS rank,
         state, compliance_pct, total_updates FROM compliance
  UNION ALL
  SELECT 'bottom',
         CAST(row_number() OVER (ORDER BY compliance_pct ASC NULLS LAST, state) AS INT),
         state, compliance_pct, total_updates FROM compliance)
WHERE rank <= 5""")
