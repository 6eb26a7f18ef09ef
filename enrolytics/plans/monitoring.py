"""Operational monitoring pages of the dashboard.

All inputs are the cleaned feeds (:func:`enrolytics.plans.ingest.clean_feed`).
Volume floors are strict and apply after aggregation. Every table is built
from per-state or per-district aggregates; raw rows are never joined.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.arith import pct, ratio, row_total
from ..operators.aggregate import group_sum, whole_table
from ..operators.ranking import asc, desc, ranked_lists, top_k
from ..sources.feeds import BIOMETRIC, DEMOGRAPHIC, ENROLMENT
from .sql_common import with_dashboard

DISTRICT = ["state", "district"]


def record_counts(feeds: dict[str, DataFrame]) -> DataFrame:
    """Rows per cleaned feed (not a sum of measures)."""
    parts = [df.agg(F.count(F.lit(1)).alias("row_count")).select(
        F.lit(name).alias("feed"), "row_count") for name, df in feeds.items()]
    return reduce(lambda a, b: a.unionByName(b), parts)


def _enrolment_states(enrolment: DataFrame) -> DataFrame:
    m = list(ENROLMENT.measures)
    return group_sum(enrolment, ["state"], m).withColumn("total_enrolment", row_total(m))


def _biometric_states(biometric: DataFrame) -> DataFrame:
    m = list(BIOMETRIC.measures)
    return group_sum(biometric, ["state"], m).withColumn("total_updates", row_total(m))


def child_share_top(enrolment: DataFrame, k: int = 10) -> DataFrame:
    s = _enrolment_states(enrolment).withColumn(
        "child_share_pct", pct("age_0_5", "total_enrolment"))
    return top_k(s, [desc("child_share_pct"), asc("state")], k).select(
        F.col("rank").cast("int"), "state", "total_enrolment", "child_share_pct")


def adult_risk_top(enrolment: DataFrame, floor: int = 1000, k: int = 10) -> DataFrame:
    s = _enrolment_states(enrolment).where(F.col("total_enrolment") > floor).withColumn(
        "adult_share_pct", pct("age_18_greater", "total_enrolment"))
    return top_k(s, [desc("adult_share_pct"), asc("state")], k).select(
        F.col("rank").cast("int"), "state", "total_enrolment", "adult_share_pct")


def child_update_laggards(biometric: DataFrame, floor: int = 5000, k: int = 10) -> DataFrame:
    s = _biometric_states(biometric).where(F.col("total_updates") > floor).withColumn(
        "child_update_pct", pct("bio_age_5_17", "total_updates"))
    return top_k(s, [asc("child_update_pct"), asc("state")], k).select(
        F.col("rank").cast("int"), "state", "total_updates", "child_update_pct")


def biometric_workload_top(biometric: DataFrame, k: int = 10) -> DataFrame:
    s = _biometric_states(biometric)
    return top_k(s, [desc("total_updates"), asc("state")], k).select(
        F.col("rank").cast("int"), "state", "bio_age_5_17", "bio_age_17_", "total_updates")


def group_zscore(df: DataFrame, keys: list[str], col: str, name: str = "z",
                 mean_name: str = "group_mean") -> DataFrame:
    """``(x - group mean) / group sample sd``; a zero sd counts as 1 and a
    one-row group gives NULL."""
    w = Window.partitionBy(*keys)
    sd = F.stddev_samp(col).over(w)
    out = df.withColumn(mean_name, F.avg(col).over(w)).withColumn("_sd", sd)
    out = out.withColumn("_sd", F.when(F.col("_sd") == 0, F.lit(1.0)).otherwise(F.col("_sd")))
    return out.withColumn(name, (F.col(col) - F.col(mean_name)) / F.col("_sd")).drop("_sd")


def child_gap_districts(enrolment: DataFrame, floor: int = 500, z: float = -1.5,
                        k: int = 10) -> DataFrame:
    """Districts far below their state's school-age share (age 5-17).

    The total leaves out age 0-5, as the dashboard page does.
    """
    d = group_sum(enrolment, DISTRICT, ["age_5_17", "age_18_greater"])
    d = d.withColumn("total", F.col("age_5_17") + F.col("age_18_greater"))
    d = d.where(F.col("total") > floor).withColumn("child_pct", pct("age_5_17", "total"))
    scored = group_zscore(d, ["state"], "child_pct", "z", "state_mean_pct")
    low = scored.where(F.col("z") < z)
    return top_k(low, [asc("z"), asc("state"), asc("district")], k).select(
        F.col("rank").cast("int"), "state", "district", "total", "child_pct",
        "state_mean_pct", "z")


def ghost_districts(enrolment: DataFrame, biometric: DataFrame, floor: int = 1000,
                    k: int = 10) -> DataFrame:
    """Districts with the fewest biometric updates per enrolment.

    A district with no biometric rows at all has no ratio and is dropped.
    """
    em, bm = list(ENROLMENT.measures), list(BIOMETRIC.measures)
    e = group_sum(enrolment, DISTRICT, em).select(
        *DISTRICT, row_total(em).alias("enrolment_volume"))
    b = group_sum(biometric, DISTRICT, bm).select(
        *DISTRICT, row_total(bm).alias("biometric_volume"))
    j = e.where(F.col("enrolment_volume") > floor).join(b, DISTRICT).withColumn(
        "ratio", ratio("biometric_volume", "enrolment_volume"))
    return top_k(j, [asc("ratio"), asc("state"), asc("district")], k).select(
        F.col("rank").cast("int"), *DISTRICT, "enrolment_volume", "biometric_volume", "ratio")


def zero_update_districts(enrolment: DataFrame, biometric: DataFrame) -> DataFrame:
    """Districts that enrol people but record no biometric updates.

    The ghost-district list needs an update ratio, so it leaves out exactly
    the districts with no biometric rows at all; this list keeps them: every
    (state, district) with a positive enrolment volume whose biometric
    volume is zero or absent, with its count of biometric rows (0 when
    absent). Both sides are per-district aggregates before the join.
    """
    em, bm = list(ENROLMENT.measures), list(BIOMETRIC.measures)
    e = group_sum(enrolment, DISTRICT, em).select(
        *DISTRICT, row_total(em).alias("enrolment_volume"))
    b = group_sum(biometric, DISTRICT, bm, [F.count(F.lit(1)).alias("biometric_rows")]).select(
        *DISTRICT, "biometric_rows", row_total(bm).alias("biometric_volume"))
    j = e.where(F.col("enrolment_volume") > 0).join(b, DISTRICT, "left")
    return j.where(F.coalesce(F.col("biometric_volume"), F.lit(0)) == 0).select(
        *DISTRICT, "enrolment_volume",
        F.coalesce(F.col("biometric_rows"), F.lit(0).cast("bigint")).alias("biometric_rows"),
        F.coalesce(F.col("biometric_volume"), F.lit(0).cast("bigint")).alias("biometric_volume"))


def _state_volume(df: DataFrame, measures, name: str) -> DataFrame:
    m = list(measures)
    return group_sum(df, ["state"], m).select("state", row_total(m).alias(name))


def growth_maturity_shares(enrolment: DataFrame, biometric: DataFrame,
                           demographic: DataFrame) -> DataFrame:
    e = _state_volume(enrolment, ENROLMENT.measures, "acquisition")
    b = _state_volume(biometric, BIOMETRIC.measures, "_b")
    d = _state_volume(demographic, DEMOGRAPHIC.measures, "_d")
    j = e.join(b, "state").join(d, "state").select(
        "state", "acquisition", (F.col("_b") + F.col("_d")).alias("maintenance"))
    total = whole_table(j, a=F.sum("acquisition"), m=F.sum("maintenance"))
    shares = j.withColumns({
        "acquisition_share": pct("acquisition", total["a"]),
        "maintenance_share": pct("maintenance", total["m"]),
    })
    med = whole_table(shares, a=F.median("acquisition_share"), m=F.median("maintenance_share"))
    return shares.withColumns({
        "median_acquisition_share": med["a"],
        "median_maintenance_share": med["m"],
    })


def churn_index(biometric: DataFrame, demographic: DataFrame, floor: int = 1000,
                k: int = 8) -> DataFrame:
    """Demographic per biometric update among states over the floor.

    Only the declared measures count as volume.
    """
    b = _state_volume(biometric, BIOMETRIC.measures, "biometric_volume")
    d = _state_volume(demographic, DEMOGRAPHIC.measures, "demographic_volume")
    j = b.where(F.col("biometric_volume") > floor).join(d, "state").withColumn(
        "churn_index", ratio("demographic_volume", "biometric_volume"))
    return ranked_lists(
        j, [("highest", [desc("churn_index"), asc("state")]),
            ("lowest", [asc("churn_index"), asc("state")])],
        k, ["state", "biometric_volume", "demographic_volume", "churn_index"])


_E_STATES = """
es AS (
  SELECT state, coalesce(sum(age_0_5), 0) AS age_0_5, coalesce(sum(age_5_17), 0) AS age_5_17,
         coalesce(sum(age_18_greater), 0) AS age_18_greater
  FROM ie WHERE state IS NOT NULL GROUP BY state),
et AS (SELECT *, CAST(age_0_5 + age_5_17 + age_18_greater AS BIGINT) AS total_enrolment FROM es)"""

_B_STATES = """
bs AS (
  SELECT state, CAST(coalesce(sum(bio_age_5_17), 0) AS BIGINT) AS bio_age_5_17,
         CAST(coalesce(sum(bio_age_17_), 0) AS BIGINT) AS bio_age_17_
  FROM ib WHERE state IS NOT NULL GROUP BY state),
bt AS (SELECT *, CAST(bio_age_5_17 + bio_age_17_ AS BIGINT) AS total_updates FROM bs)"""

RECORD_COUNTS_SQL = with_dashboard("""
c AS (
  SELECT 'enrolment' AS feed, count(*) AS row_count FROM ie
  UNION ALL SELECT 'biometric', count(*) FROM ib
  UNION ALL SELECT 'demographic', count(*) FROM id)
SELECT * FROM c""")

CHILD_SHARE_TOP_SQL = with_dashboard(_E_STATES + """,
r AS (
  SELECT state, total_enrolment, age_0_5 / nullif(total_enrolment, 0) * 100 AS child_share_pct
  FROM et),
o AS (
  SELECT CAST(row_number() OVER (ORDER BY child_share_pct DESC NULLS LAST, state) AS INT) AS rank,
         state, total_enrolment, child_share_pct FROM r)
SELECT * FROM o WHERE rank <= 10""")

ADULT_RISK_TOP_SQL = with_dashboard(_E_STATES + """,
r AS (
  SELECT state, total_enrolment, age_18_greater / total_enrolment * 100 AS adult_share_pct
  FROM et WHERE total_enrolment > 1000),
o AS (
  SELECT CAST(row_number() OVER (ORDER BY adult_share_pct DESC NULLS LAST, state) AS INT) AS rank,
         state, total_enrolment, adult_share_pct FROM r)
SELECT * FROM o WHERE rank <= 10""")

CHILD_UPDATE_LAGGARDS_SQL = with_dashboard(_B_STATES + """,
r AS (
  SELECT state, total_updates, bio_age_5_17 / total_updates * 100 AS child_update_pct
  FROM bt WHERE total_updates > 5000),
o AS (
  SELECT CAST(row_number() OVER (ORDER BY child_update_pct ASC NULLS LAST, state) AS INT) AS rank,
         state, total_updates, child_update_pct FROM r)
SELECT * FROM o WHERE rank <= 10""")

BIOMETRIC_WORKLOAD_TOP_SQL = with_dashboard(_B_STATES + """,
o AS (
  SELECT CAST(row_number() OVER (ORDER BY total_updates DESC NULLS LAST, state) AS INT) AS rank,
         state, bio_age_5_17, bio_age_17_, total_updates FROM bt)
SELECT * FROM o WHERE rank <= 10""")

CHILD_GAP_DISTRICTS_SQL = with_dashboard("""
ds AS (
  SELECT state, district, coalesce(sum(age_5_17), 0) AS a, coalesce(sum(age_18_greater), 0) AS g
  FROM ie WHERE state IS NOT NULL AND district IS NOT NULL GROUP BY state, district),
k AS (
  SELECT state, district, CAST(a + g AS BIGINT) AS total, a / (a + g) * 100 AS child_pct
  FROM ds WHERE a + g > 500),
s AS (
  SELECT *, avg(child_pct) OVER (PARTITION BY state) AS state_mean_pct,
         stddev_samp(child_pct) OVER (PARTITION BY state) AS sd
  FROM k),
z AS (
  SELECT state, district, total, child_pct, state_mean_pct,
         (child_pct - state_mean_pct) / (CASE WHEN sd = 0 THEN 1.0 ELSE sd END) AS z
  FROM s),
o AS (
  SELECT CAST(row_number() OVER (ORDER BY z, state, district) AS INT) AS rank, *
  FROM z WHERE z < -1.5)
SELECT * FROM o WHERE rank <= 10""")

GHOST_DISTRICTS_SQL = with_dashboard("""
ed AS (
  SELECT state, district, coalesce(sum(age_0_5), 0) + coalesce(sum(age_5_17), 0)
         + coalesce(sum(age_18_greater), 0) AS enrolment_volume
  FROM ie WHERE state IS NOT NULL AND district IS NOT NULL GROUP BY state, district),
bd AS (
  SELECT state, district, coalesce(sum(bio_age_5_17), 0) + coalesce(sum(bio_age_17_), 0)
         AS biometric_volume
  FROM ib WHERE state IS NOT NULL AND district IS NOT NULL GROUP BY state, district),
j AS (
  SELECT state, district, CAST(enrolment_volume AS BIGINT) AS enrolment_volume,
         CAST(biometric_volume AS BIGINT) AS biometric_volume,
         biometric_volume / enrolment_volume AS ratio
  FROM ed JOIN bd USING (state, district) WHERE enrolment_volume > 1000),
o AS (
  SELECT CAST(row_number() OVER (ORDER BY ratio, state, district) AS INT) AS rank, * FROM j)
SELECT * FROM o WHERE rank <= 10""")

GROWTH_MATURITY_SHARES_SQL = with_dashboard("""
ev AS (
  SELECT state, coalesce(sum(age_0_5), 0) + coalesce(sum(age_5_17), 0)
         + coalesce(sum(age_18_greater), 0) AS acquisition
  FROM ie WHERE state IS NOT NULL GROUP BY state),
bv AS (
  SELECT state, coalesce(sum(bio_age_5_17), 0) + coalesce(sum(bio_age_17_), 0) AS b
  FROM ib WHERE state IS NOT NULL GROUP BY state),
dv AS (
  SELECT state, coalesce(sum(demo_age_5_17), 0) + coalesce(sum(demo_age_17_), 0) AS d
  FROM id WHERE state IS NOT NULL GROUP BY state),
j AS (
  SELECT state, CAST(acquisition AS BIGINT) AS acquisition, CAST(b + d AS BIGINT) AS maintenance
  FROM ev JOIN bv USING (state) JOIN dv USING (state)),
s AS (
  SELECT *, acquisition / nullif((SELECT sum(acquisition) FROM j), 0) * 100 AS acquisition_share,
         maintenance / nullif((SELECT sum(maintenance) FROM j), 0) * 100 AS maintenance_share
  FROM j)
SELECT *, (SELECT median(acquisition_share) FROM s) AS median_acquisition_share,
       (SELECT median(maintenance_share) FROM s) AS median_maintenance_share
FROM s""")

CHURN_INDEX_SQL = with_dashboard("""
bv AS (
  SELECT state, coalesce(sum(bio_age_5_17), 0) + coalesce(sum(bio_age_17_), 0) AS biometric_volume
  FROM ib WHERE state IS NOT NULL GROUP BY state),
dv AS (
  SELECT state, coalesce(sum(demo_age_5_17), 0) + coalesce(sum(demo_age_17_), 0)
         AS demographic_volume
  FROM id WHERE state IS NOT NULL GROUP BY state),
j AS (
  SELECT state, CAST(biometric_volume AS BIGINT) AS biometric_volume,
         CAST(demographic_volume AS BIGINT) AS demographic_volume,
         demographic_volume / biometric_volume AS churn_index
  FROM bv JOIN dv USING (state) WHERE biometric_volume > 1000)
SELECT * FROM (
  SELECT 'highest' AS list,
         CAST(row_number() OVER (ORDER BY churn_index DESC NULLS LAST, state) AS INT) AS rank,
         state, biometric_volume, demographic_volume, churn_index FROM j
  UNION ALL
  SELECT 'lowest', CAST(row_number() OVER (ORDER BY churn_index ASC NULLS LAST, state) AS INT),
         state, biometric_volume, demographic_volume, churn_index FROM j)
WHERE rank <= 8""")

ZERO_UPDATE_DISTRICTS_SQL = with_dashboard("""
ed AS (
  SELECT state, district, coalesce(sum(age_0_5), 0) + coalesce(sum(age_5_17), 0)
         + coalesce(sum(age_18_greater), 0) AS enrolment_volume
  FROM ie WHERE state IS NOT NULL AND district IS NOT NULL GROUP BY state, district),
bd AS (
  SELECT state, district, count(*) AS biometric_rows,
         coalesce(sum(bio_age_5_17), 0) + coalesce(sum(bio_age_17_), 0) AS biometric_volume
  FROM ib WHERE state IS NOT NULL AND district IS NOT NULL GROUP BY state, district)
SELECT state, district, CAST(enrolment_volume AS BIGINT) AS enrolment_volume,
       CAST(coalesce(biometric_rows, 0) AS BIGINT) AS biometric_rows,
       CAST(coalesce(biometric_volume, 0) AS BIGINT) AS biometric_volume
FROM ed LEFT JOIN bd USING (state, district)
WHERE enrolment_volume > 0 AND coalesce(biometric_volume, 0) = 0""")
