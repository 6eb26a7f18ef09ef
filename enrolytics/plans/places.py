"""Monthly volumes of all services for the country and every place in it.

Rows are summed by the names as they were typed before names are standardised,
and all four levels come from that one table by grouping sets, so each feed is
read once and a hot pincode collapses before any shuffle.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.arith import row_total
from ..functions.places import standard_places
from ..operators.aggregate import sum_or_zero
from ..sources.feeds import FEEDS
from .sql_common import with_dashboard

PLACE = ["state", "district", "pincode"]
# Level of a row by the number of place names that it leaves open.
LEVELS = ("pincode", "district", "state", "country")


def typed_place_sums(clean: dict[str, DataFrame]) -> DataFrame:
    """Per month and place as typed, each feed's volume in a column of its own."""
    parts = []
    for name, df in clean.items():
        total = row_total(FEEDS[name].measures, skip_nulls=True)
        sums = df.groupBy(F.trunc("date", "month").alias("month"), *PLACE).agg(
            sum_or_zero(total, "volume"))
        parts.append(sums.select("month", *PLACE, *(
            (F.col("volume") if name == other else F.lit(0).cast("long")).alias(other)
            for other in FEEDS)))
    return reduce(DataFrame.unionByName, parts)


def place_month_volumes(clean: dict[str, DataFrame]) -> DataFrame:
    """One row per month and country, state, district or pincode with rows in any
    feed. A row without a name counts only at the levels above that name."""
    keys = ["month", *PLACE]
    sets = [keys[:n] for n in range(4, 0, -1)]
    sums = standard_places(typed_place_sums(clean)).groupingSets(sets, *keys).agg(
        *(F.sum(name).alias(name) for name in FEEDS), F.grouping_id().alias("_open"))
    # The names left open are the last bits: 0, 1, 3 and 7.
    named = reduce(lambda a, b: a & b, (
        F.col(c).isNotNull() | (F.col("_open").bitwiseAND(bit) > 0)
        for c, bit in zip(PLACE, (4, 2, 1))))
    level = F.element_at(F.array(*map(F.lit, LEVELS)), F.bit_count("_open") + 1)
    return sums.where(named).select("month", level.alias("level"), *PLACE, *FEEDS)


def _named(column: str) -> str:
    return f"nullif(nfc_normalize(upper(regexp_replace({column}, '^\\s+|\\s+$', '', 'g'))), '')"


_NAMES = (f"date_trunc('month', date)::DATE AS month, {_named('state')} AS state, "
          f"{_named('district')} AS district, regexp_replace({_named('pincode')}, '\\.0$', '') AS pincode")
PLACE_MONTH_VOLUMES_SQL = with_dashboard(f"""
r AS (
  SELECT {_NAMES}, coalesce(age_0_5, 0) + coalesce(age_5_17, 0) + coalesce(age_18_greater, 0) AS e,
         0 AS b, 0 AS d FROM ie
  UNION ALL
  SELECT {_NAMES}, 0, coalesce(bio_age_5_17, 0) + coalesce(bio_age_17_, 0), 0 FROM ib
  UNION ALL
  SELECT {_NAMES}, 0, 0, coalesce(demo_age_5_17, 0) + coalesce(demo_age_17_, 0) FROM id),
p AS (
  SELECT month, 'country' AS level, NULL AS state, NULL AS district, NULL AS pincode, e, b, d FROM r
  UNION ALL
  SELECT month, 'state', state, NULL, NULL, e, b, d FROM r WHERE state IS NOT NULL
  UNION ALL
  SELECT month, 'district', state, district, NULL, e, b, d FROM r
  WHERE state IS NOT NULL AND district IS NOT NULL
  UNION ALL
  SELECT month, 'pincode', state, district, pincode, e, b, d FROM r
  WHERE state IS NOT NULL AND district IS NOT NULL AND pincode IS NOT NULL)
SELECT month, level, state, district, pincode, CAST(sum(e) AS BIGINT) AS enrolment,
       CAST(sum(b) AS BIGINT) AS biometric, CAST(sum(d) AS BIGINT) AS demographic
FROM p GROUP BY ALL""")
