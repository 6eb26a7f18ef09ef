"""Maintenance ratio: growth (enrolment) against maintenance (biometric updates).

Each state's share of national enrolment is set against its share of
biometric updates, over states present in both feeds; states are split at
the two medians into four quadrants. National totals and medians are scalar
subqueries over the per-state aggregate, so no row-level data is joined.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.arith import band, is_true, pct, ratio
from ..operators.aggregate import volume, whole_table
from ..operators.ranking import asc, desc, ranked_lists
from ..sources.feeds import BIOMETRIC, ENROLMENT, report_rows
from .sql_common import with_report

POWERHOUSE = "1. Powerhouse (High Growth, High Updates)"
MATURE = "2. Mature (Low Growth, High Updates)"
INACTIVE = "3. Inactive (Low Growth, Low Updates)"
LAGGING = "4. Lagging (High Growth, Low Updates)"


def median_quadrants(df: DataFrame, x: str, y: str, labels: tuple[str, str, str, str],
                     name: str) -> DataFrame:
    """Label rows by ``x >= median(x)`` and ``y >= median(y)``.

    ``labels`` are (high x high y, low x high y, low x low y, high x low y).
    NULL values count as low.
    """
    med = whole_table(df, mx=F.median(x), my=F.median(y))
    hx = is_true(F.col(x) >= med["mx"])
    hy = is_true(F.col(y) >= med["my"])
    label = (F.when(hx & hy, labels[0]).when(~hx & hy, labels[1])
             .when(~hx & ~hy, labels[2]).otherwise(labels[3]))
    return df.withColumn(name, label)


def maintenance_quadrants(enrolment: DataFrame, biometric: DataFrame) -> DataFrame:
    e = volume(report_rows(enrolment, ENROLMENT), ["state"], list(ENROLMENT.measures),
               "enrolment_volume")
    b = volume(report_rows(biometric, BIOMETRIC), ["state"], list(BIOMETRIC.measures),
               "biometric_volume")
    both = e.join(b, "state")
    total = whole_table(both, e=F.sum("enrolment_volume"), b=F.sum("biometric_volume"))
    shares = both.withColumns({
        "growth_share": pct("enrolment_volume", total["e"]),
        "maintenance_share": pct("biometric_volume", total["b"]),
    })
    kept = shares.where(is_true((F.col("growth_share") > 0) & (F.col("maintenance_share") > 0)))
    return median_quadrants(kept, "growth_share", "maintenance_share",
                            (POWERHOUSE, MATURE, INACTIVE, LAGGING), "quadrant")


def growth_maintenance_correlation(quadrants: DataFrame) -> DataFrame:
    """Pearson r of the two shares with a strength label.

    Written as ``sxy / sqrt(sxx * syy)`` so that a constant column gives NULL
    instead of an error.
    """
    x, y = "growth_share", "maintenance_share"
    r = F.try_divide(F.regr_sxy(y, x), F.sqrt(F.regr_sxx(y, x) * F.regr_syy(y, x)))
    out = quadrants.agg(F.count(F.lit(1)).alias("state_count"), r.alias("r"))
    return out.withColumn("strength", band("r", [(0.8, "Strong"), (0.5, "Moderate")], "Weak"))


def quadrant_summary(quadrants: DataFrame) -> DataFrame:
    return quadrants.groupBy("quadrant").agg(
        F.count(F.lit(1)).alias("state_count"),
        F.avg("growth_share").alias("avg_growth_share"),
        F.avg("maintenance_share").alias("avg_maintenance_share"))


def maintenance_ratio_extremes(quadrants: DataFrame, k: int = 5) -> DataFrame:
    with_ratio = quadrants.withColumn("ratio", ratio("maintenance_share", "growth_share"))
    return ranked_lists(
        with_ratio,
        [("maintenance_heavy", [desc("ratio"), asc("state")]),
         ("growth_risk", [asc("ratio"), asc("state")])],
        k, ["state", "ratio"])


QUADRANT_CTES = """
ev AS (
  SELECT state, coalesce(sum(age_0_5), 0) + coalesce(sum(age_5_17), 0)
                + coalesce(sum(age_18_greater), 0) AS enrolment_volume
  FROM e WHERE state IS NOT NULL GROUP BY state),
bv AS (
  SELECT state, coalesce(sum(bio_age_5_17), 0) + coalesce(sum(bio_age_17_), 0) AS biometric_volume
  FROM b WHERE state IS NOT NULL GROUP BY state),
j AS (SELECT * FROM ev JOIN bv USING (state)),
sh AS (
  SELECT state, CAST(enrolment_volume AS BIGINT) AS enrolment_volume,
         CAST(biometric_volume AS BIGINT) AS biometric_volume,
         enrolment_volume / nullif((SELECT sum(enrolment_volume) FROM j), 0) * 100 AS growth_share,
         biometric_volume / nullif((SELECT sum(biometric_volume) FROM j), 0) * 100 AS maintenance_share
  FROM j),
k AS (SELECT * FROM sh WHERE coalesce(growth_share > 0 AND maintenance_share > 0, false)),
quadrants AS (
  SELECT *, CASE
      WHEN growth_share >= (SELECT median(growth_share) FROM k)
       AND maintenance_share >= (SELECT median(maintenance_share) FROM k)
        THEN '1. Powerhouse (High Growth, High Updates)'
      WHEN maintenance_share >= (SELECT median(maintenance_share) FROM k)
        THEN '2. Mature (Low Growth, High Updates)'
      WHEN growth_share >= (SELECT median(growth_share) FROM k)
        THEN '4. Lagging (High Growth, Low Updates)'
      ELSE '3. Inactive (Low Growth, Low Updates)' END AS quadrant
  FROM k)"""

MAINTENANCE_QUADRANTS_SQL = with_report(QUADRANT_CTES + """
SELECT * FROM quadrants""")

GROWTH_MAINTENANCE_CORRELATION_SQL = with_report(QUADRANT_CTES + """,
c AS (
  SELECT count(*) AS state_count,
         regr_sxy(maintenance_share, growth_share)
           / nullif(sqrt(regr_sxx(maintenance_share, growth_share)
                         * regr_syy(maintenance_share, growth_share)), 0) AS r
  FROM quadrants)
SELECT state_count, r,
       CASE WHEN r > 0.8 THEN 'Strong' WHEN r > 0.5 THEN 'Moderate' ELSE 'Weak' END AS strength
FROM c""")

QUADRANT_SUMMARY_SQL = with_report(QUADRANT_CTES + """
SELECT quadrant, count(*) AS state_count, avg(growth_share) AS avg_growth_share,
       avg(maintenance_share) AS avg_maintenance_share
FROM quadrants GROUP BY quadrant""")

MAINTENANCE_RATIO_EXTREMES_SQL = with_report(QUADRANT_CTES + """,
r AS (SELECT state, maintenance_share / growth_share AS ratio FROM quadrants)
SELECT * FROM (
  SELECT 'maintenance_heavy' AS list,
         CAST(row_number() OVER (ORDER BY ratio DESC NULLS LAST, state) AS INT) AS rank,
         state, ratio FROM r
  UNION ALL
  SELECT 'growth_risk', CAST(row_number() OVER (ORDER BY ratio ASC NULLS LAST, state) AS INT),
         state, ratio FROM r)
WHERE rank <= 5""")
