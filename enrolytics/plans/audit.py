"""Operators who make fewer child updates than their place and time suggest.

Rows are summed by state, month and operator before anything else, so what is
compared is as small as the number of operators, however many rows there are.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.arith import ratio, row_total
from ..functions.places import standard_places
from ..operators.aggregate import sum_or_zero
from ..sources.feeds import BIOMETRIC
from .sql_common import with_dashboard


def operator_audit(biometric: DataFrame) -> DataFrame:
    """Per operator, all updates, child updates, and the child updates expected at
    the usual child share of each state and month worked in, with their ratio.

    The usual share covers all rows, also those without an operator. Rows without
    a state are left out; NULL counts are 0.
    """
    typed = biometric.groupBy("state", F.trunc("date", "month").alias("month"), "operator_id").agg(
        sum_or_zero("bio_age_5_17", "children"),
        sum_or_zero(row_total(BIOMETRIC.measures, skip_nulls=True), "all"))
    work = standard_places(typed).where("state is not null")
    here = Window.partitionBy("state", "month")
    usual = ratio(F.sum("children").over(here), F.sum("all").over(here))
    expected = F.coalesce(F.col("all") * usual, F.lit(0.0))
    return work.withColumn("expected", expected).where("operator_id is not null").groupBy(
        "operator_id").agg(
        F.sum("all").alias("updates"), F.sum("children").alias("child_updates"),
        F.sum("expected").alias("expected_child_updates")).withColumn(
        "child_index", ratio("child_updates", "expected_child_updates"))


OPERATOR_AUDIT_SQL = with_dashboard(r"""
r AS (
  SELECT nullif(nfc_normalize(upper(regexp_replace(state, '^\s+|\s+$', '', 'g'))), '') AS state,
         date_trunc('month', date) AS month, operator_id, coalesce(bio_age_5_17, 0) AS c,
         coalesce(bio_age_5_17, 0) + coalesce(bio_age_17_, 0) AS n FROM ib),
u AS (SELECT state, month, sum(c) / nullif(sum(n), 0) AS share FROM r GROUP BY ALL),
o AS (
  SELECT operator_id, CAST(sum(n) AS BIGINT) AS updates, CAST(sum(c) AS BIGINT) AS child_updates,
         coalesce(sum(n * share), 0)::DOUBLE AS expected_child_updates
  FROM r JOIN u USING (state, month) WHERE operator_id IS NOT NULL GROUP BY operator_id)
SELECT *, child_updates / nullif(expected_child_updates, 0) AS child_index FROM o""")
