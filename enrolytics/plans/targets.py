"""Places measured against the registry's policy targets."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.arith import pct, ratio, row_total
from ..operators.aggregate import group_sum, sum_or_zero, whole_table
from ..sources.feeds import BIOMETRIC, ENROLMENT
from .sql_common import with_dashboard

CENTRE_MONTHLY_TARGET = 120
DISTRICT = ["state", "district"]
# Districts with no more enrolments than this are not judged.
LEAST_ENROLMENT = 1000


def centre_monthly_target(biometric: DataFrame, target: int = CENTRE_MONTHLY_TARGET) -> DataFrame:
    """Child biometric updates of every centre in every month of the feed, and
    whether they reach ``target``. Months without rows count as 0.

    A centre keeps one sum a month, from which its row of months is filled.
    """
    month = F.trunc("date", "month")
    sums = biometric.where("station_id is not null").groupBy(
        "station_id", month.alias("month")).agg(sum_or_zero("bio_age_5_17", "n"))
    centres = sums.groupBy("station_id").agg(
        F.map_from_entries(F.collect_list(F.struct("month", "n"))).alias("found"))
    span = whole_table(biometric, first=F.min(month), last=F.max(month))
    months = F.sequence(span["first"], span["last"], F.expr("interval 1 month"))
    grid = centres.select("station_id", "found", F.explode(months).alias("month"))
    updates = F.coalesce(F.try_element_at("found", F.col("month")), F.lit(0))
    return grid.select("station_id", "month", updates.cast("long").alias("child_updates"),
                       (updates >= target).alias("target_met"))


def district_action_list(enrolment: DataFrame, biometric: DataFrame) -> DataFrame:
    """One row per district and missed target: too many adults or too few infants
    among those enrolled, too few children among biometric updates, too few
    updates for the enrolments. A value equal to its target is no finding."""
    e = group_sum(enrolment, DISTRICT, list(ENROLMENT.measures)).withColumn(
        "enrolled", row_total(ENROLMENT.measures)).where(F.col("enrolled") > LEAST_ENROLMENT)
    b = group_sum(biometric, DISTRICT, list(BIOMETRIC.measures)).withColumn(
        "updated", row_total(BIOMETRIC.measures))
    both = e.join(b, DISTRICT, "left")
    # (finding, value, whether more than the target is the miss, target)
    rules = (
        ("adult_enrolment", pct("age_18_greater", "enrolled"), True, 25.0),
        ("child_enrolment", pct("age_0_5", "enrolled"), False, 20.0),
        ("child_updates", pct("bio_age_5_17", "updated"), False, 40.0),
        ("missing_updates", ratio(F.coalesce("updated", F.lit(0)), "enrolled"), False, 0.2))
    missed = [F.when(value > target if above else value < target, F.struct(
        F.lit(name).alias("finding"), value.alias("value"), F.lit(target).alias("target")))
        for name, value, above, target in rules]
    return both.select(*DISTRICT, F.inline(F.array_compact(F.array(*missed))))


CENTRE_MONTHLY_TARGET_SQL = with_dashboard(f"""
months AS (
  SELECT unnest(generate_series(date_trunc('month', min(date)), date_trunc('month', max(date)),
                                INTERVAL 1 MONTH))::DATE AS month FROM ib),
centres AS (SELECT DISTINCT station_id FROM ib WHERE station_id IS NOT NULL),
s AS (
  SELECT station_id, date_trunc('month', date)::DATE AS month, sum(bio_age_5_17) AS n
  FROM ib GROUP BY ALL)
SELECT station_id, month, CAST(coalesce(n, 0) AS BIGINT) AS child_updates,
       coalesce(n, 0) >= {CENTRE_MONTHLY_TARGET} AS target_met
FROM centres CROSS JOIN months LEFT JOIN s USING (station_id, month)""")

DISTRICT_ACTION_LIST_SQL = with_dashboard(f"""
e AS (
  SELECT state, district, coalesce(sum(age_0_5), 0) AS infants, coalesce(sum(age_18_greater), 0)
         AS adults, infants + adults + coalesce(sum(age_5_17), 0) AS n
  FROM ie WHERE state IS NOT NULL AND district IS NOT NULL GROUP BY state, district
  HAVING n > {LEAST_ENROLMENT}),
b AS (
  SELECT state, district, coalesce(sum(bio_age_5_17), 0) AS children,
         children + coalesce(sum(bio_age_17_), 0) AS m
  FROM ib WHERE state IS NOT NULL AND district IS NOT NULL GROUP BY state, district),
v AS (SELECT e.*, coalesce(children, 0) AS children, coalesce(m, 0) AS m
      FROM e LEFT JOIN b USING (state, district)),
f AS (
  SELECT state, district, 'adult_enrolment' AS finding, adults / n * 100 AS value, 25.0::DOUBLE
         AS target FROM v WHERE adults / n * 100 > 25
  UNION ALL
  SELECT state, district, 'child_enrolment', infants / n * 100, 20 FROM v WHERE infants / n * 100 < 20
  UNION ALL
  SELECT state, district, 'child_updates', children / m * 100, 40 FROM v
  WHERE m > 0 AND children / m * 100 < 40
  UNION ALL
  SELECT state, district, 'missing_updates', m / n, 0.2 FROM v WHERE m / n < 0.2)
SELECT * FROM f""")
