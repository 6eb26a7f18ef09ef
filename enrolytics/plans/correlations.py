"""How the age bands and risk ratios move together across places.

All bands are summed per place as typed, names are standardised on that small
table, and states, districts and pincodes come from it by grouping sets. A place
then brings one value for each pair of measures to ordinary grouped statistics.
"""

from __future__ import annotations

from functools import reduce
from itertools import combinations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.arith import ratio, row_total
from ..functions.places import standard_places
from ..operators.aggregate import sum_or_zero
from ..sources.feeds import BIOMETRIC, DEMOGRAPHIC, ENROLMENT, FEEDS
from .places import PLACE
from .sql_common import with_dashboard

BANDS = tuple(m for feed in FEEDS.values() for m in feed.measures)
MEASURES = (*BANDS, "child_ratio", "adult_ratio", "churn_index")
# Level of a place by the number of names that it leaves open.
LEVELS = ("pincode", "district", "state")


def place_measures(clean: dict[str, DataFrame]) -> DataFrame:
    """``level`` and all ``MEASURES`` of every place with rows in all feeds."""
    parts = []
    for name, df in clean.items():
        own = FEEDS[name].measures
        sums = df.groupBy(*PLACE).agg(*(sum_or_zero(m) for m in own))
        parts.append(sums.select(
            *PLACE, *((F.col(m) if m in own else F.lit(0).cast("long")).alias(m) for m in BANDS),
            *(F.lit(name == other).alias(f"in_{other}") for other in FEEDS)))
    places = standard_places(reduce(DataFrame.unionByName, parts)).where("state is not null")
    sums = places.groupingSets([PLACE, PLACE[:2], PLACE[:1]], *PLACE).agg(
        *(F.sum(m).alias(m) for m in BANDS), *(F.max(f"in_{f}").alias(f"in_{f}") for f in FEEDS),
        F.grouping_id().alias("open"))
    named = ((F.col("open") >= 2) | F.col("district").isNotNull()) & (
        (F.col("open") >= 1) | F.col("pincode").isNotNull())
    everywhere = reduce(lambda a, b: a & b, (F.col(f"in_{f}") for f in FEEDS))
    enrolled = row_total(ENROLMENT.measures)
    return sums.where(named & everywhere).select(
        F.element_at(F.array(*map(F.lit, LEVELS)), F.bit_count("open") + 1).alias("level"), *BANDS,
        ratio("age_0_5", enrolled).alias("child_ratio"),
        ratio("age_18_greater", enrolled).alias("adult_ratio"),
        ratio(row_total(DEMOGRAPHIC.measures), row_total(BIOMETRIC.measures)).alias("churn_index"))


def measure_correlations(clean: dict[str, DataFrame]) -> DataFrame:
    """Per level and pair of measures, Pearson's r over the places that have both.

    Every pair has a row at every level; r is NULL with fewer than two places or
    when either measure is constant.
    """
    places = place_measures(clean)
    spark, pairs = places.sparkSession, list(combinations(MEASURES, 2))
    grid = spark.createDataFrame([(level, *pair) for level in LEVELS for pair in pairs],
                                 "level string, measure_1 string, measure_2 string")
    values = places.select("level", F.inline(F.array(*(
        F.struct(F.lit(a).alias("measure_1"), F.lit(b).alias("measure_2"),
                 F.col(a).cast("double").alias("x"), F.col(b).cast("double").alias("y"))
        for a, b in pairs)))).where("x is not null and y is not null")
    r = F.regr_sxy("y", "x") / F.sqrt(F.regr_sxx("y", "x")) / F.sqrt(F.regr_syy("y", "x"))
    varied = (F.min("x") < F.max("x")) & (F.min("y") < F.max("y"))
    keys = ["level", "measure_1", "measure_2"]
    found = values.groupBy(*keys).agg(F.count("*").alias("places"), F.when(
        varied, F.greatest(F.lit(-1.0), F.least(F.lit(1.0), r))).alias("r"))
    return grid.join(found, keys, "left").select(
        *keys, F.coalesce("places", F.lit(0).cast("long")).alias("places"), "r")


def _name(column: str) -> str:
    return f"nullif(nfc_normalize(upper(regexp_replace({column}, '^\\s+|\\s+$', '', 'g'))), '')"


def _feed_sql(view: str, feed: str) -> str:
    own = FEEDS[feed].measures
    return (f"SELECT {_name('state')} AS state, {_name('district')} AS district, "
            f"regexp_replace({_name('pincode')}, '\\.0$', '') AS pincode, '{feed}' AS feed, "
            + ", ".join(f"{m if m in own else 'NULL'}::BIGINT AS {m}" for m in BANDS)
            + f" FROM {view}")


def _level_sql(level: str, keys: list[str]) -> str:
    return (f"SELECT '{level}' AS level, "
            + ", ".join(f"coalesce(sum({m}), 0)::DOUBLE AS {m}" for m in BANDS)
            + f" FROM r WHERE {' AND '.join(f'{k} IS NOT NULL' for k in keys)}"
            f" GROUP BY {', '.join(keys)} HAVING count(DISTINCT feed) = 3")


def _pair_sql(level: str, a: str, b: str) -> str:
    both = f"{a} IS NOT NULL AND {b} IS NOT NULL"
    return (f"SELECT '{level}' AS level, '{a}' AS measure_1, '{b}' AS measure_2, count(*) AS places, "
            f"CASE WHEN min({a}) < max({a}) AND min({b}) < max({b}) THEN corr({a}, {b}) END AS r "
            f"FROM m WHERE level = '{level}' AND {both}")


MEASURE_CORRELATIONS_SQL = with_dashboard(f"""
r AS ({' UNION ALL '.join(_feed_sql(v, f) for v, f in (
    ('ie', 'enrolment'), ('ib', 'biometric'), ('id', 'demographic')))}),
p AS ({' UNION ALL '.join(_level_sql(level, PLACE[:3 - i]) for i, level in enumerate(LEVELS))}),
m AS (
  SELECT *, age_0_5 / nullif(age_0_5 + age_5_17 + age_18_greater, 0) AS child_ratio,
         age_18_greater / nullif(age_0_5 + age_5_17 + age_18_greater, 0) AS adult_ratio,
         (demo_age_5_17 + demo_age_17_) / nullif(bio_age_5_17 + bio_age_17_, 0) AS churn_index FROM p)
{' UNION ALL '.join(_pair_sql(level, a, b) for level in LEVELS for a, b in combinations(MEASURES, 2))}""")
