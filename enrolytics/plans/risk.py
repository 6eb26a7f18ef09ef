"""Per-pincode risk features scored by the anomaly page.

Each feed gives every pincode a volume and one risk ratio. Pincodes are
exact text, so differently written codes stay apart. The grouping is a
partial aggregate first, which absorbs hot pincodes such as a mass update
centre holding a large share of all rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.arith import ratio_or_zero, row_total
from ..operators.aggregate import group_sum
from ..sources.feeds import FEEDS
from .sql_common import with_dashboard

COMPLIANCE_GAP = "Compliance Gap (Zero Child Updates)"
ADULT_CATCH_UP = "Adult Catch-up / Potential Fraud"
ADDRESS_MILL = "Mass Address Update Mill"

# feed -> (bands added into the total, band on top of the ratio, reason)
RISK_FEATURES = {
    "biometric": (("bio_age_5_17", "bio_age_17_"), "bio_age_5_17", COMPLIANCE_GAP),
    "enrolment": (("age_0_5", "age_18_greater"), "age_18_greater", ADULT_CATCH_UP),
    "demographic": (("demo_age_5_17", "demo_age_17_"), "demo_age_17_", ADDRESS_MILL),
}


def pincode_risk(clean: DataFrame, feed: str) -> DataFrame:
    """(pincode, total, ratio, reason) for one cleaned feed."""
    bands, top, reason = RISK_FEATURES[feed]
    s = group_sum(clean, ["pincode"], list(bands))
    total = F.col(bands[0]) + F.col(bands[1])
    return s.select("pincode", total.alias("total"), F.col(top)).select(
        "pincode", "total", ratio_or_zero(top, "total").alias("ratio"),
        F.lit(reason).alias("reason"))


def biometric_pincode_risk(biometric: DataFrame) -> DataFrame:
    return pincode_risk(biometric, "biometric")


def enrolment_pincode_risk(enrolment: DataFrame) -> DataFrame:
    return pincode_risk(enrolment, "enrolment")


def demographic_pincode_risk(demographic: DataFrame) -> DataFrame:
    return pincode_risk(demographic, "demographic")


def adult_enrolment_spikes(enrolment: DataFrame, deviations: float = 2.0) -> DataFrame:
    """Days on which a pincode enrolled adults only, and more than ``deviations``
    standard deviations above its own mean over the days with rows.

    Rows collapse to one a pincode and day first, so a pincode's history is
    bounded by the number of days.
    """
    days = group_sum(enrolment, ["pincode", "date"], list(FEEDS["enrolment"].measures))
    own = Window.partitionBy("pincode")
    judged = days.select("pincode", "date", F.col("age_18_greater").alias("adults"),
                         row_total(["age_0_5", "age_5_17"]).alias("minors")).withColumns({
                             "mean_adults": F.avg("adults").over(own),
                             "sd_adults": F.stddev_samp("adults").over(own)})
    spike = F.col("adults") > F.col("mean_adults") + deviations * F.col("sd_adults")
    return judged.where((F.col("adults") > 0) & (F.col("minors") == 0) & spike).drop("minors")


def _risk_sql(view: str, a: str, b: str, top: str, reason: str) -> str:
    return with_dashboard(f"""
p AS (
  SELECT pincode, coalesce(sum({a}), 0) AS a, coalesce(sum({b}), 0) AS b,
         coalesce(sum({top}), 0) AS t
  FROM {view} WHERE pincode IS NOT NULL GROUP BY pincode)
SELECT pincode, CAST(a + b AS BIGINT) AS total,
       CASE WHEN a + b > 0 THEN t / (a + b) ELSE 0.0 END AS ratio,
       '{reason}' AS reason
FROM p""")


BIOMETRIC_PINCODE_RISK_SQL = _risk_sql("ib", "bio_age_5_17", "bio_age_17_", "bio_age_5_17",
                                       COMPLIANCE_GAP)
ENROLMENT_PINCODE_RISK_SQL = _risk_sql("ie", "age_0_5", "age_18_greater", "age_18_greater",
                                       ADULT_CATCH_UP)
DEMOGRAPHIC_PINCODE_RISK_SQL = _risk_sql("id", "demo_age_5_17", "demo_age_17_", "demo_age_17_",
                                         ADDRESS_MILL)

ADULT_ENROLMENT_SPIKES_SQL = with_dashboard("""
d AS (
  SELECT pincode, date, CAST(coalesce(sum(age_18_greater), 0) AS BIGINT) AS adults,
         coalesce(sum(age_0_5), 0) + coalesce(sum(age_5_17), 0) AS minors
  FROM ie WHERE pincode IS NOT NULL GROUP BY pincode, date),
s AS (
  SELECT pincode, avg(adults) AS mean_adults, stddev_samp(adults) AS sd_adults
  FROM d GROUP BY pincode)
SELECT pincode, date, adults, mean_adults, sd_adults FROM d JOIN s USING (pincode)
WHERE adults > 0 AND minors = 0 AND adults > mean_adults + 2 * sd_adults""")
