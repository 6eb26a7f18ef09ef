"""Enrolment-awareness report: how much of each state's enrolment is infants.

A state where infants (age 0-5) outnumber adults in new enrolments is aware
of early enrolment; the reverse marks adult catch-up. The report reads the
enrolment drops with dates unchecked.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.arith import compare_label, pct, row_total
from ..operators.aggregate import group_sum, summary
from ..operators.ranking import asc, desc, ranked_lists
from ..sources.feeds import ENROLMENT, report_rows
from .sql_common import with_report

HIGH_AWARENESS = "High Awareness (Child > Adult)"
POOR_AWARENESS = "Poor Awareness (Adult > Child)"


def enrolment_awareness(enrolment: DataFrame) -> DataFrame:
    """Per state: band sums, total, child and adult shares and a status."""
    measures = list(ENROLMENT.measures)
    sums = group_sum(report_rows(enrolment, ENROLMENT), ["state"], measures)
    out = sums.select("state", *measures, row_total(measures).alias("total_enrolment"))
    out = out.withColumns({
        "child_share_pct": pct("age_0_5", "total_enrolment"),
        "adult_share_pct": pct("age_18_greater", "total_enrolment"),
    })
    return out.withColumn("status", compare_label(
        "child_share_pct", "adult_share_pct", HIGH_AWARENESS, POOR_AWARENESS))


def awareness_summary(awareness: DataFrame) -> DataFrame:
    """Spread of child share across states, each state weighted once."""
    return summary(awareness, "child_share_pct", suffix="_pct")


def awareness_extremes(awareness: DataFrame, k: int = 5) -> DataFrame:
    """Top and bottom ``k`` states by child share."""
    return ranked_lists(
        awareness,
        [("top", [desc("child_share_pct"), asc("state")]),
         ("bottom", [asc("child_share_pct"), asc("state")])],
        k, ["state", "child_share_pct", "total_enrolment"])


def awareness_long(awareness: DataFrame) -> DataFrame:
    """Both shares per state in long form with a shared sort order."""
    # One row per state: ordering this small aggregate in one partition is cheap.
    order = Window.orderBy(
        (F.col("child_share_pct") + F.col("adult_share_pct")).desc_nulls_last(),
        asc("state"))
    ordered = awareness.select(
        "state", "child_share_pct", "adult_share_pct",
        F.row_number().over(order).cast("int").alias("sort_order"))
    long = ordered.unpivot(
        ["state", "sort_order"],
        [F.col("child_share_pct").alias("Child_Share_Pct"),
         F.col("adult_share_pct").alias("Adult_Share_Pct")],
        "age_group", "percentage")
    return long.select("state", "age_group", "percentage", "sort_order")


# Per-state awareness rows, as a CTE named ``awareness``.
AWARENESS_CTES = """
s AS (
  SELECT state,
         coalesce(sum(age_0_5), 0) AS age_0_5,
         coalesce(sum(age_5_17), 0) AS age_5_17,
         coalesce(sum(age_18_greater), 0) AS age_18_greater
  FROM e WHERE state IS NOT NULL GROUP BY state),
t AS (
  SELECT *, age_0_5 + age_5_17 + age_18_greater AS total_enrolment FROM s),
r AS (
  SELECT *, age_0_5 / nullif(total_enrolment, 0) * 100 AS child_share_pct,
            age_18_greater / nullif(total_enrolment, 0) * 100 AS adult_share_pct
  FROM t),
awareness AS (
  SELECT state, CAST(age_0_5 AS BIGINT) AS age_0_5, CAST(age_5_17 AS BIGINT) AS age_5_17,
         CAST(age_18_greater AS BIGINT) AS age_18_greater,
         CAST(total_enrolment AS BIGINT) AS total_enrolment,
         child_share_pct, adult_share_pct,
         CASE WHEN coalesce(child_share_pct > adult_share_pct, false)
              THEN 'High Awareness (Child > Adult)'
              ELSE 'Poor Awareness (Adult > Child)' END AS status
  FROM r)"""

ENROLMENT_AWARENESS_SQL = with_report(AWARENESS_CTES + """
SELECT * FROM awareness""")

AWARENESS_SUMMARY_SQL = with_report(AWARENESS_CTES + """
SELECT count(child_share_pct) AS state_count,
       avg(child_share_pct) AS mean_pct,
       median(child_share_pct) AS median_pct,
       stddev_samp(child_share_pct) AS stddev_pct,
       min(child_share_pct) AS min_pct,
       max(child_share_pct) AS max_pct
FROM awareness""")

AWARENESS_EXTREMES_SQL = with_report(AWARENESS_CTES + """
SELECT * FROM (
  SELECT 'top' AS list,
         CAST(row_number() OVER (ORDER BY child_share_pct DESC NULLS LAST, state) AS INT) AS rank,
         state, child_share_pct, total_enrolment FROM awareness
  UNION ALL
  SELECT 'bottom',
         CAST(row_number() OVER (ORDER BY child_share_pct ASC NULLS LAST, state) AS INT),
         state, child_share_pct, total_enrolment FROM awareness)
WHERE rank <= 5""")

AWARENESS_LONG_SQL = with_report(AWARENESS_CTES + """,
o AS (
  SELECT *, CAST(row_number() OVER (
      ORDER BY child_share_pct + adult_share_pct DESC NULLS LAST, state) AS INT) AS sort_order
  FROM awareness)
SELECT state, 'Child_Share_Pct' AS age_group, child_share_pct AS percentage, sort_order FROM o
UNION ALL
SELECT state, 'Adult_Share_Pct', adult_share_pct, sort_order FROM o""")
