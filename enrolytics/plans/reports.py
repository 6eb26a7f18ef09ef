"""All batch reports from one reading of the feeds.

The reports need sums, row counts and monthly means by state and district. A
*digest* holds just that: feed rows that agree in place, month and in which
counts are missing become one row with their sums, ``reports`` telling how many
they were. Digests have the feeds' column names, so every report reads them as
it would read the feeds, and they grow with places and months, not with rows.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..functions.dates import parse_day_month_year
from ..sources.feeds import Feed, report_rows

# The key columns of every report and of the tables written with it.
REPORT_KEYS: dict[str, tuple[str, ...]] = {
    "enrolment_awareness": ("state",), "awareness_summary": (),
    "awareness_extremes": ("list", "rank"), "awareness_long": ("state", "age_group"),
    "biometric_compliance": ("state",), "compliance_summary": (),
    "compliance_extremes": ("list", "rank"),
    "district_deviation": ("state", "district"), "district_summary": (),
    "district_extremes": ("list", "rank"),
    "maintenance_quadrants": ("state",), "growth_maintenance_correlation": (),
    "quadrant_summary": ("quadrant",), "maintenance_ratio_extremes": ("list", "rank"),
    "maturity_matrix": ("state",), "maturity_summary": (), "zone_distribution": ("zone",),
    "maturity_leaders": ("list", "rank"),
    "monthly_profile": ("measure", "month_num"), "seasonality_summary": ("measure",),
    "stability_ratio": ("state",), "stability_summary": (), "high_churn_states": ("state",),
    "most_stable_states": ("rank",), "stability_outliers": ("state",),
    "service_volumes": ("state",), "state_frequency": ("feed", "rank"),
    "normalized_bivariate": ("state",), "log_volumes": ("state",), "state_profile": ("state_id",),
}


def feed_digest(rows: DataFrame, feed: Feed) -> DataFrame:
    """The rows that the reports read, collapsed as the module describes. ``date``
    is the first day of the month, NULL where the text is no ``d-M-yyyy`` day."""
    month = F.trunc(parse_day_month_year(F.col("date")), "month")
    missing = [F.col(m).isNull().alias(f"no_{m}") for m in feed.measures]
    return report_rows(rows, feed).groupBy(
        month.alias("date"), "state", "district", *missing).agg(
        *(F.sum(m).alias(m) for m in feed.measures), F.count("*").alias("reports")).select(
        "date", "state", "district", *feed.measures, "reports",
        F.lit(feed.file_words[0]).alias("source_file"))


def written_values(spark: SparkSession, out_dir: str) -> DataFrame:
    """Every value of the written reports: (table_name, key_1, key_2, column_name,
    number, text), one row per table row and column that is no key."""

    def values(name: str, keys: tuple[str, ...]) -> DataFrame:
        table = spark.read.parquet(f"{out_dir}/{name}")

        def value(field: T.StructField):
            numeric, c = isinstance(field.dataType, T.NumericType), F.col(field.name)
            return F.struct(F.lit(field.name).alias("column_name"),
                            (c if numeric else F.lit(None)).cast("double").alias("number"),
                            (F.lit(None) if numeric else c).cast("string").alias("text"))

        return table.select(
            F.lit(name).alias("table_name"),
            *((F.col(keys[i]).cast("string") if i < len(keys) else F.lit("")).alias(f"key_{i + 1}")
              for i in range(2)),
            F.inline(F.array(*(value(f) for f in table.schema if f.name not in keys))))

    return reduce(DataFrame.unionByName, (values(*item) for item in REPORT_KEYS.items()))
