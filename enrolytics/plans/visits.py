"""Demographic updates made where and when biometric updates were made too.

They show how many people could do both in one visit. Both feeds are summed by
pincode and day before they meet, so a pincode that holds a large share of all
rows brings at most one row a day (and state) to the join.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.arith import pct, row_total
from ..operators.aggregate import group_sum, sum_or_zero
from ..sources.feeds import BIOMETRIC, DEMOGRAPHIC
from .sql_common import with_dashboard


def same_day_updates(biometric: DataFrame, demographic: DataFrame) -> DataFrame:
    """Per state, the volume of demographic updates, the part of it made at a
    pincode and day with biometric updates, and its share in percent."""
    bio, demo = list(BIOMETRIC.measures), list(DEMOGRAPHIC.measures)
    served = group_sum(biometric, ["pincode", "date"], bio).where(row_total(bio) > 0).select(
        "pincode", "date", F.lit(True).alias("served"))
    days = demographic.where("state is not null").groupBy("state", "pincode", "date").agg(
        sum_or_zero(row_total(demo, skip_nulls=True), "volume"))
    return days.join(served, ["pincode", "date"], "left").groupBy("state").agg(
        F.sum("volume").alias("demographic_volume"),
        sum_or_zero(F.when(F.col("served"), F.col("volume")), "same_day_volume")).withColumn(
        "same_day_pct", pct("same_day_volume", "demographic_volume"))


SAME_DAY_UPDATES_SQL = with_dashboard("""
served AS (
  SELECT pincode, date FROM ib WHERE pincode IS NOT NULL GROUP BY pincode, date
  HAVING coalesce(sum(bio_age_5_17), 0) + coalesce(sum(bio_age_17_), 0) > 0),
r AS (
  SELECT state, coalesce(demo_age_5_17, 0) + coalesce(demo_age_17_, 0) AS v,
         EXISTS (SELECT 1 FROM served s WHERE s.pincode = id.pincode AND s.date = id.date) AS same
  FROM id WHERE state IS NOT NULL),
s AS (SELECT state, sum(v) AS v, coalesce(sum(v) FILTER (same), 0) AS w FROM r GROUP BY state)
SELECT state, CAST(v AS BIGINT) AS demographic_volume, CAST(w AS BIGINT) AS same_day_volume,
       w / nullif(v, 0) * 100 AS same_day_pct FROM s""")
