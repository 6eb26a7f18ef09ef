"""Maturity matrix: child growth quality against update intensity per state.

Growth quality is the infant share of enrolment; update intensity is
biometric plus demographic updates per enrolment. Both use add-then-sum
totals (a row with any NULL measure adds nothing), over states present in
all three feeds, split at the medians into four zones.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.arith import pct, ratio
from ..operators.aggregate import non_null_keys, row_total_sum, sum_or_zero
from ..operators.ranking import asc, desc, ranked_lists
from ..sources.feeds import BIOMETRIC, DEMOGRAPHIC, ENROLMENT, report_rows
from .maintenance import median_quadrants
from .sql_common import with_report

SUSTAINABLE = "1. Sustainable (High Child Growth, High Updates)"
LEGACY = "2. Legacy (Low Child Growth, High Updates)"
EMERGING = "3. Emerging (High Child Growth, Low Updates)"
CATCH_UP = "4. Catch-Up (Low Child Growth, Low Updates)"


def maturity_matrix(enrolment: DataFrame, biometric: DataFrame,
                    demographic: DataFrame) -> DataFrame:
    e = non_null_keys(report_rows(enrolment, ENROLMENT), ["state"]).groupBy("state").agg(
        row_total_sum(list(ENROLMENT.measures), "enrolment_volume"),
        sum_or_zero("age_0_5", "child_enrolment"))
    b = non_null_keys(report_rows(biometric, BIOMETRIC), ["state"]).groupBy("state").agg(
        row_total_sum(list(BIOMETRIC.measures), "biometric_volume"))
    d = non_null_keys(report_rows(demographic, DEMOGRAPHIC), ["state"]).groupBy("state").agg(
        row_total_sum(list(DEMOGRAPHIC.measures), "demographic_volume"))
    m = e.join(b, "state").join(d, "state").withColumns({
        "growth_quality_pct": pct("child_enrolment", "enrolment_volume"),
        "maintenance_intensity": ratio(
            F.col("biometric_volume") + F.col("demographic_volume"), "enrolment_volume"),
    })
    # Zone order (high x high y, low x high y, low x low y, high x low y).
    zoned = median_quadrants(m, "growth_quality_pct", "maintenance_intensity",
                             (SUSTAINABLE, LEGACY, CATCH_UP, EMERGING), "zone")
    return zoned.select("state", "enrolment_volume", "child_enrolment", "biometric_volume",
                        "demographic_volume", "growth_quality_pct", "maintenance_intensity",
                        "zone")


def maturity_summary(matrix: DataFrame) -> DataFrame:
    return matrix.agg(
        F.count(F.lit(1)).alias("state_count"),
        F.median("growth_quality_pct").alias("median_growth_quality_pct"),
        F.median("maintenance_intensity").alias("median_maintenance_intensity"))


def zone_distribution(matrix: DataFrame) -> DataFrame:
    return matrix.groupBy("zone").agg(F.count(F.lit(1)).alias("state_count"))


def maturity_leaders(matrix: DataFrame, k: int = 5) -> DataFrame:
    cols = ["state", "growth_quality_pct", "maintenance_intensity", "zone"]
    sustainable = matrix.where(F.col("zone").contains("Sustainable"))
    leaders = ranked_lists(
        sustainable, [("sustainable_by_volume", [desc("enrolment_volume"), asc("state")])],
        k, cols)
    overall = ranked_lists(
        matrix,
        [("by_intensity", [desc("maintenance_intensity"), asc("state")]),
         ("by_growth_quality", [desc("growth_quality_pct"), asc("state")])],
        k, cols)
    return leaders.unionByName(overall)


MATRIX_CTES = """
ev AS (
  SELECT state,
         coalesce(sum(age_0_5 + age_5_17 + age_18_greater), 0) AS enrolment_volume,
         coalesce(sum(age_0_5), 0) AS child_enrolment
  FROM e WHERE state IS NOT NULL GROUP BY state),
bv AS (
  SELECT state, coalesce(sum(bio_age_5_17 + bio_age_17_), 0) AS biometric_volume
  FROM b WHERE state IS NOT NULL GROUP BY state),
dv AS (
  SELECT state, coalesce(sum(demo_age_5_17 + demo_age_17_), 0) AS demographic_volume
  FROM d WHERE state IS NOT NULL GROUP BY state),
j AS (
  SELECT state, CAST(enrolment_volume AS BIGINT) AS enrolment_volume,
         CAST(child_enrolment AS BIGINT) AS child_enrolment,
         CAST(biometric_volume AS BIGINT) AS biometric_volume,
         CAST(demographic_volume AS BIGINT) AS demographic_volume,
         child_enrolment / nullif(enrolment_volume, 0) * 100 AS growth_quality_pct,
         (biometric_volume + demographic_volume) / nullif(enrolment_volume, 0)
           AS maintenance_intensity
  FROM ev JOIN bv USING (state) JOIN dv USING (state)),
matrix AS (
  SELECT *, CASE
      WHEN coalesce(growth_quality_pct >= (SELECT median(growth_quality_pct) FROM j), false)
       AND coalesce(maintenance_intensity >= (SELECT median(maintenance_intensity) FROM j), false)
        THEN '1. Sustainable (High Child Growth, High Updates)'
      WHEN coalesce(maintenance_intensity >= (SELECT median(maintenance_intensity) FROM j), false)
        THEN '2. Legacy (Low Child Growth, High Updates)'
      WHEN coalesce(growth_quality_pct >= (SELECT median(growth_quality_pct) FROM j), false)
        THEN '3. Emerging (High Child Growth, Low Updates)'
      ELSE '4. Catch-Up (Low Child Growth, Low Updates)' END AS zone
  FROM j)"""

MATURITY_MATRIX_SQL = with_report(MATRIX_CTES + """
SELECT * FROM matrix""")

MATURITY_SUMMARY_SQL = with_report(MATRIX_CTES + """
SELECT count(*) AS state_count, median(growth_quality_pct) AS median_growth_quality_pct,
       median(maintenance_intensity) AS median_maintenance_intensity
FROM matrix""")

ZONE_DISTRIBUTION_SQL = with_report(MATRIX_CTES + """
SELECT zone, count(*) AS state_count FROM matrix GROUP BY zone""")

MATURITY_LEADERS_SQL = with_report(MATRIX_CTES + """
SELECT * FROM (
  SELECT 'sustainable_by_volume' AS list, CAST(row_number() OVER (
           ORDER BY enrolment_volume DESC NULLS LAST, state) AS INT) AS rank,
         state, growth_quality_pct, maintenance_intensity, zone
  FROM matrix WHERE contains(zone, 'Sustainable')
  UNION ALL
  SELECT 'by_intensity', CAST(row_number() OVER (
           ORDER BY maintenance_intensity DESC NULLS LAST, state) AS INT),
         state, growth_quality_pct, maintenance_intensity, zone FROM matrix
  UNION ALL
  SELECT 'by_growth_quality', CAST(row_number() OVER (
           ORDER BY growth_quality_pct DESC NULLS LAST, state) AS INT),
         state, growth_quality_pct, maintenance_intensity, zone FROM matrix)
WHERE rank <= 5""")
