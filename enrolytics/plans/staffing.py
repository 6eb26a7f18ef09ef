"""How many operators each enrolment centre needs on the coming days."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.arith import ratio, row_total
from ..operators.aggregate import sum_or_zero, whole_table
from ..operators.forecast import HORIZON_DAYS, MIN_DATES, forecast
from ..sources.feeds import BIOMETRIC


def centre_days(biometric: DataFrame) -> DataFrame:
    """Per centre and day with rows: the updates ``y``, those ``handled`` by known
    operators, and the number of these ``operators``.

    Rows are summed by operator first, so a mass update centre spreads over tasks.
    """
    shifts = biometric.groupBy("station_id", "date", "operator_id").agg(
        sum_or_zero(row_total(BIOMETRIC.measures, skip_nulls=True), "n"))
    return shifts.groupBy("station_id", F.col("date").alias("ds")).agg(
        F.sum("n").alias("y"), sum_or_zero(F.when(F.col("operator_id").isNotNull(), F.col("n")), "handled"),
        F.count("operator_id").alias("operators"))


def centre_staffing_forecast(days: DataFrame, horizon: int = HORIZON_DAYS) -> DataFrame:
    """Per centre and each of the ``horizon`` days after the last one in ``days``
    (see :func:`centre_days`), the forecast updates and the operators they take.

    ``pace`` is what an operator gets done on a day at this centre. Days without
    rows count as 0 from the centre's first day on; a centre with rows on 30 or
    fewer days gives none.
    """
    last = whole_table(days, last=F.max("ds"))["last"]
    centres = days.where("station_id is not null").groupBy("station_id").agg(
        F.min("ds").alias("first"), F.count("*").alias("dates"),
        ratio(F.sum("handled"), F.sum("operators")).alias("pace")).where(F.col("dates") >= MIN_DATES)
    idle = centres.select("station_id", F.explode(F.sequence("first", last)).alias("ds"),
                          F.lit(0).cast("long").alias("y"))
    busy = days.join(centres, "station_id", "left_semi").select("station_id", "ds", "y")
    series = busy.unionByName(idle).groupBy("station_id", "ds").agg(F.sum("y").alias("y"))
    ahead = forecast(series, ["station_id"], horizon).where("is_forecast")
    return ahead.join(centres, "station_id").select(
        "station_id", "ds", F.greatest("yhat", F.lit(0.0)).alias("yhat"), "pace").withColumn(
        "operators_needed", F.ceil(ratio("yhat", "pace")))
