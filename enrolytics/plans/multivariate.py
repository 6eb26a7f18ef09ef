"""Multivariate state profiles: the three service volumes side by side.

``state_volumes`` aggregates each feed once per state (all bands in one
pass) and inner-joins the three small aggregates; every profile below is a
projection or a scalar-subquery statistic over that table.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.arith import log_volume, pct, row_total
from ..operators.aggregate import frequency, group_sum, row_count, whole_table
from ..operators.ranking import asc, desc, top_k
from ..session import materialize
from ..sources.feeds import BIOMETRIC, DEMOGRAPHIC, ENROLMENT, FEEDS, report_rows
from .delivery import deliver
from .sql_common import with_dashboard, with_report


def state_volumes(enrolment: DataFrame, biometric: DataFrame, demographic: DataFrame,
                  select_rows: bool = True) -> DataFrame:
    """Per state in all three feeds: enrol, bio, demo and the infant and
    adult enrolment sums (sum-then-add). ``select_rows=False`` takes the
    frames as already chosen (cleaned feeds)."""
    if select_rows:
        enrolment = report_rows(enrolment, ENROLMENT)
        biometric = report_rows(biometric, BIOMETRIC)
        demographic = report_rows(demographic, DEMOGRAPHIC)
    em = list(ENROLMENT.measures)
    e = group_sum(enrolment, ["state"], em).select(
        "state", row_total(em).alias("enrol"), "age_0_5", "age_18_greater")
    b = group_sum(biometric, ["state"], list(BIOMETRIC.measures))
    b = b.select("state", row_total(list(BIOMETRIC.measures)).alias("bio"))
    d = group_sum(demographic, ["state"], list(DEMOGRAPHIC.measures))
    d = d.select("state", row_total(list(DEMOGRAPHIC.measures)).alias("demo"))
    return e.join(b, "state").join(d, "state")


def service_volumes(enrolment: DataFrame, biometric: DataFrame,
                    demographic: DataFrame) -> DataFrame:
    return state_volumes(enrolment, biometric, demographic).select(
        "state", "enrol", "bio", "demo")


def dashboard_service_volumes(enrolment: DataFrame, biometric: DataFrame,
                              demographic: DataFrame) -> DataFrame:
    """The three volumes per state on the dashboard's cleaned feeds (dated
    rows of the chosen drops): the base table of its multivariate page."""
    return state_volumes(enrolment, biometric, demographic, select_rows=False).select(
        "state", "enrol", "bio", "demo")


def _most_rows(counts: DataFrame, k: int) -> DataFrame:
    """Per feed, the ``k`` states with the largest ``row_count``."""
    w = Window.partitionBy("feed").orderBy(desc("row_count"), asc("state"))
    ranked = counts.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k)
    return ranked.select("feed", F.col("rank").cast("int"), "state", "row_count")


def state_frequency(feeds: dict[str, DataFrame], k: int = 10) -> DataFrame:
    """Per feed, the ``k`` states with the most rows (not volume)."""
    parts = [
        frequency(report_rows(df, FEEDS[name]), "state").withColumn("feed", F.lit(name))
        for name, df in feeds.items()
    ]
    return _most_rows(reduce(lambda a, b: a.unionByName(b), parts), k)


def deliver_volumes(enrolment: DataFrame, biometric: DataFrame, demographic: DataFrame,
                    out_dir: str, k: int = 10) -> DataFrame:
    """Write the service volumes and the profiles derived from them.

    Each feed is read once, into its sums and row counts per state; volumes
    and frequencies both come from those. Returns the written volumes.
    """
    sums = {}
    for feed, df in ((ENROLMENT, enrolment), (BIOMETRIC, biometric), (DEMOGRAPHIC, demographic)):
        per_state = report_rows(df, feed).where("state is not null").groupBy("state").agg(
            row_count(df).alias("row_count"), *[F.sum(m).alias(m) for m in feed.measures])
        sums[feed.name] = materialize(per_state)
    bands = state_volumes(*sums.values(), select_rows=False)
    counts = reduce(DataFrame.unionByName, [
        df.select(F.lit(name).alias("feed"), "state", "row_count") for name, df in sums.items()])
    return deliver(bands.select("state", "enrol", "bio", "demo"), "service_volumes", {
        "state_frequency": lambda _: _most_rows(counts, k),
        "normalized_bivariate": normalized_bivariate,
        "log_volumes": log_volumes,
        "state_profile": lambda _: state_profile(bands),
    }, out_dir)


def min_max_scale(df: DataFrame, cols: dict[str, str]) -> DataFrame:
    """``(x - min) / (max - min)`` for each ``{column: score name}``; NULL
    when the column is constant."""
    stats = {}
    for c in cols:
        stats[f"lo_{c}"] = F.min(c)
        stats[f"hi_{c}"] = F.max(c)
    s = whole_table(df, **stats)
    return df.withColumns({
        name: F.try_divide((F.col(c) - s[f"lo_{c}"]).cast("double"),
                           (s[f"hi_{c}"] - s[f"lo_{c}"]).cast("double"))
        for c, name in cols.items()})


def normalized_bivariate(volumes: DataFrame) -> DataFrame:
    scored = min_max_scale(volumes, {"enrol": "enrol_score", "bio": "bio_score"})
    line = whole_table(scored, slope=F.regr_slope("bio_score", "enrol_score"),
                       intercept=F.regr_intercept("bio_score", "enrol_score"))
    out = scored.select("state", "enrol_score", "bio_score",
                        line["slope"].alias("slope"), line["intercept"].alias("intercept"))
    return out.withColumn("fitted", F.col("intercept") + F.col("slope") * F.col("enrol_score"))


def log_volumes(volumes: DataFrame) -> DataFrame:
    return volumes.select("state", log_volume("enrol").alias("log_enrol"),
                          log_volume("bio").alias("log_bio"),
                          log_volume("demo").alias("log_demo"))


def state_profile(volumes_with_bands: DataFrame, k: int = 15) -> DataFrame:
    """Top ``k`` states by enrolment with shares and a zero-based id."""
    v = volumes_with_bands.withColumns({
        "child_share_pct": pct("age_0_5", "enrol"),
        "adult_share_pct": pct("age_18_greater", "enrol"),
    })
    ranked = top_k(v, [desc("enrol"), asc("state")], k)
    return ranked.select((F.col("rank") - 1).cast("int").alias("state_id"), "state", "enrol",
                         "bio", "demo", "child_share_pct", "adult_share_pct")


VOLUME_CTES = """
ev AS (
  SELECT state, coalesce(sum(age_0_5), 0) AS age_0_5, coalesce(sum(age_5_17), 0) AS age_5_17,
         coalesce(sum(age_18_greater), 0) AS age_18_greater
  FROM e WHERE state IS NOT NULL GROUP BY state),
bv AS (
  SELECT state, coalesce(sum(bio_age_5_17), 0) + coalesce(sum(bio_age_17_), 0) AS bio
  FROM b WHERE state IS NOT NULL GROUP BY state),
dv AS (
  SELECT state, coalesce(sum(demo_age_5_17), 0) + coalesce(sum(demo_age_17_), 0) AS demo
  FROM d WHERE state IS NOT NULL GROUP BY state),
vb AS (
  SELECT state, CAST(age_0_5 + age_5_17 + age_18_greater AS BIGINT) AS enrol,
         CAST(bio AS BIGINT) AS bio, CAST(demo AS BIGINT) AS demo,
         CAST(age_0_5 AS BIGINT) AS age_0_5, CAST(age_18_greater AS BIGINT) AS age_18_greater
  FROM ev JOIN bv USING (state) JOIN dv USING (state)),
volumes AS (SELECT state, enrol, bio, demo FROM vb)"""

SERVICE_VOLUMES_SQL = with_report(VOLUME_CTES + """
SELECT * FROM volumes""")

STATE_FREQUENCY_SQL = with_report("""
c AS (
  SELECT 'enrolment' AS feed, state, count(*) AS row_count FROM e
  WHERE state IS NOT NULL GROUP BY state
  UNION ALL
  SELECT 'biometric', state, count(*) FROM b WHERE state IS NOT NULL GROUP BY state
  UNION ALL
  SELECT 'demographic', state, count(*) FROM d WHERE state IS NOT NULL GROUP BY state),
r AS (
  SELECT feed, CAST(row_number() OVER (PARTITION BY feed ORDER BY row_count DESC, state)
                    AS INT) AS rank, state, row_count FROM c)
SELECT * FROM r WHERE rank <= 10""")

NORMALIZED_BIVARIATE_SQL = with_report(VOLUME_CTES + """,
s AS (
  SELECT state,
         (enrol - (SELECT min(enrol) FROM volumes))
           / nullif((SELECT max(enrol) FROM volumes) - (SELECT min(enrol) FROM volumes), 0)
           AS enrol_score,
         (bio - (SELECT min(bio) FROM volumes))
           / nullif((SELECT max(bio) FROM volumes) - (SELECT min(bio) FROM volumes), 0)
           AS bio_score
  FROM volumes),
l AS (SELECT regr_slope(bio_score, enrol_score) AS slope,
             regr_intercept(bio_score, enrol_score) AS intercept FROM s)
SELECT state, CAST(enrol_score AS DOUBLE) AS enrol_score, CAST(bio_score AS DOUBLE) AS bio_score,
       slope, intercept, intercept + slope * enrol_score AS fitted
FROM s, l""")

LOG_VOLUMES_SQL = with_report(VOLUME_CTES + """
SELECT state, ln(1 + enrol) AS log_enrol, ln(1 + bio) AS log_bio, ln(1 + demo) AS log_demo
FROM volumes""")

STATE_PROFILE_SQL = with_report(VOLUME_CTES + """,
r AS (
  SELECT *, row_number() OVER (ORDER BY enrol DESC NULLS LAST, state) AS rn FROM vb)
SELECT CAST(rn - 1 AS INT) AS state_id, state, enrol, bio, demo,
       age_0_5 / nullif(enrol, 0) * 100 AS child_share_pct,
       age_18_greater / nullif(enrol, 0) * 100 AS adult_share_pct
FROM r WHERE rn <= 15""")

DASHBOARD_SERVICE_VOLUMES_SQL = with_dashboard("""
ev AS (
  SELECT state, coalesce(sum(age_0_5), 0) + coalesce(sum(age_5_17), 0)
                + coalesce(sum(age_18_greater), 0) AS enrol
  FROM ie WHERE state IS NOT NULL GROUP BY state),
bv AS (
  SELECT state, coalesce(sum(bio_age_5_17), 0) + coalesce(sum(bio_age_17_), 0) AS bio
  FROM ib WHERE state IS NOT NULL GROUP BY state),
dv AS (
  SELECT state, coalesce(sum(demo_age_5_17), 0) + coalesce(sum(demo_age_17_), 0) AS demo
  FROM id WHERE state IS NOT NULL GROUP BY state)
SELECT state, CAST(enrol AS BIGINT) AS enrol, CAST(bio AS BIGINT) AS bio,
       CAST(demo AS BIGINT) AS demo
FROM ev JOIN bv USING (state) JOIN dv USING (state)""")
