"""Reports and dashboard tables on three made-up states, against tables worked
out by hand from what each analysis promises."""

from __future__ import annotations

import datetime as dt
import math

import pytest

from enrolytics import jobs
from enrolytics.sources.feeds import FEEDS, feed_path, feed_schema

MARCH = "01-03-2025"
FIRST, FIFTH = dt.date(2025, 3, 1), dt.date(2025, 4, 5)
# date, state, district, pincode and the feed's counts
ROWS = {
    "enrolment": [(MARCH, "A", "x", "1", 6000, 2000, 2000), (MARCH, "B", "y", "2", 5000, 5000, 10000),
                  ("5-4-2025", "C", "z", "3", 2000, 4000, 4000),
                  ("31-02-2025", None, "q", None, 9, 9, 9)],  # no such day, no state
    "biometric": [(MARCH, "A", "x", "1", 3000, 7000), (MARCH, "B", "y", "2", 1000, 9000),
                  ("05-04-2025", "C", "z", "3", 15000, 15000)],
    "demographic": [(MARCH, "A", "x", "1", 1000, 4000), (MARCH, "B", "y", "2", 10000, 10000),
                    (MARCH, "C", "z", "3", 5000, 0), ("2025-03-01", "C", "z", "3", 0, 10000)],
}
POWERHOUSE = "1. Powerhouse (High Growth, High Updates)"
SUSTAINABLE = "1. Sustainable (High Child Growth, High Updates)"
LEGACY = "2. Legacy (Low Child Growth, High Updates)"
GAP, FRAUD, MILL = ("Compliance Gap (Zero Child Updates)", "Adult Catch-up / Potential Fraud",
                    "Mass Address Update Mill")
FEW = "Insufficient data for pattern analysis."
THIRD = 100 / 3

EXPECTED = {
    "awareness_summary": [(3, 35, 25, math.sqrt(475), 20, 60)],
    "awareness_extremes": [
        ("top", 1, "A", 60, 10000), ("top", 2, "B", 25, 20000), ("top", 3, "C", 20, 10000),
        ("bottom", 1, "C", 20, 10000), ("bottom", 2, "B", 25, 20000), ("bottom", 3, "A", 60, 10000)],
    "awareness_long": [
        ("A", "Child_Share_Pct", 60, 1), ("A", "Adult_Share_Pct", 20, 1), ("B", "Child_Share_Pct", 25, 2),
        ("B", "Adult_Share_Pct", 50, 2), ("C", "Child_Share_Pct", 20, 3), ("C", "Adult_Share_Pct", 40, 3)],
    "biometric_compliance": [("A", 3000, 7000, 10000, 30, 30), ("B", 1000, 9000, 10000, 10, 30),
                             ("C", 15000, 15000, 30000, 50, 30)],
    "compliance_summary": [(3, 30, 30, 20, 10, 50)],
    "compliance_extremes": [
        ("top", 1, "C", 50, 30000), ("top", 2, "A", 30, 10000), ("top", 3, "B", 10, 10000),
        ("bottom", 1, "B", 10, 10000), ("bottom", 2, "A", 30, 10000), ("bottom", 3, "C", 50, 30000)],
    "district_summary": [(3, 10000, 20000)],
    "district_extremes": [
        ("highest_total", 1, "B", "y", 20000, 20000, 0), ("highest_total", 2, "A", "x", 10000, 10000, 0),
        ("highest_total", 3, "C", "z", 10000, 10000, 0), ("highest_deviation", 1, "A", "x", 10000, 10000, 0),
        ("highest_deviation", 2, "B", "y", 20000, 20000, 0), ("highest_deviation", 3, "C", "z", 10000, 10000, 0),
        ("lowest_total", 1, "A", "x", 10000, 10000, 0), ("lowest_total", 2, "C", "z", 10000, 10000, 0),
        ("lowest_total", 3, "B", "y", 20000, 20000, 0)],
    "maintenance_quadrants": [("A", 10000, 10000, 25, 20, POWERHOUSE), ("B", 20000, 10000, 50, 20, POWERHOUSE),
                              ("C", 10000, 30000, 25, 60, POWERHOUSE)],
    "growth_maintenance_correlation": [(3, -0.5, "Weak")],
    "quadrant_summary": [(POWERHOUSE, 3, THIRD, THIRD)],
    "maintenance_ratio_extremes": [
        ("maintenance_heavy", 1, "C", 2.4), ("maintenance_heavy", 2, "A", 0.8), ("maintenance_heavy", 3, "B", 0.4),
        ("growth_risk", 1, "B", 0.4), ("growth_risk", 2, "A", 0.8), ("growth_risk", 3, "C", 2.4)],
    "maturity_summary": [(3, 25, 1.5)],
    "zone_distribution": [(SUSTAINABLE, 2), (LEGACY, 1)],
    "maturity_leaders": [
        ("sustainable_by_volume", 1, "B", 25, 1.5, SUSTAINABLE), ("sustainable_by_volume", 2, "A", 60, 1.5, SUSTAINABLE),
        ("by_intensity", 1, "C", 20, 4.5, LEGACY), ("by_intensity", 2, "A", 60, 1.5, SUSTAINABLE),
        ("by_intensity", 3, "B", 25, 1.5, SUSTAINABLE), ("by_growth_quality", 1, "A", 60, 1.5, SUSTAINABLE),
        ("by_growth_quality", 2, "B", 25, 1.5, SUSTAINABLE), ("by_growth_quality", 3, "C", 20, 4.5, LEGACY)],
    "monthly_profile": [
        ("biometric", "bio_age_5_17", 3, "March", 2000), ("biometric", "bio_age_5_17", 4, "April", 15000),
        ("biometric", "bio_age_17_", 3, "March", 8000), ("biometric", "bio_age_17_", 4, "April", 15000),
        ("enrolment", "age_0_5", 3, "March", 5500), ("enrolment", "age_0_5", 4, "April", 2000),
        ("enrolment", "age_18_greater", 3, "March", 6000), ("enrolment", "age_18_greater", 4, "April", 4000)],
    "stability_summary": [(3, 1.5, 2)],
    "high_churn_states": [("B", 1, 10000, 20000, 0.5)],
    "most_stable_states": [(1, "A", 2), (2, "C", 2), (3, "B", 0.5)],
    "state_frequency": [
        ("enrolment", 1, "A", 1), ("enrolment", 2, "B", 1), ("enrolment", 3, "C", 1), ("biometric", 1, "A", 1),
        ("biometric", 2, "B", 1), ("biometric", 3, "C", 1), ("demographic", 1, "C", 2),
        ("demographic", 2, "A", 1), ("demographic", 3, "B", 1)],
    "service_volumes": [("A", 10000, 10000, 5000), ("B", 20000, 10000, 20000), ("C", 10000, 30000, 15000)],
    "normalized_bivariate": [("A", 0, 0, -0.5, 0.5, 0.5), ("B", 1, 0, -0.5, 0.5, 0), ("C", 0, 1, -0.5, 0.5, 0.5)],
    "log_volumes": [("A", math.log(10001), math.log(10001), math.log(5001)),
                    ("B", math.log(20001), math.log(10001), math.log(20001)),
                    ("C", math.log(10001), math.log(30001), math.log(15001))],
    "state_profile": [(0, "B", 20000, 10000, 20000, 25, 50), (1, "A", 10000, 10000, 5000, 60, 20),
                      (2, "C", 10000, 30000, 15000, 20, 40)],
    "record_counts": [("enrolment", 3), ("biometric", 3), ("demographic", 4)],
    "child_share_top": [(1, "A", 10000, 60), (2, "B", 20000, 25), (3, "C", 10000, 20)],
    "adult_risk_top": [(1, "B", 20000, 50), (2, "C", 10000, 40), (3, "A", 10000, 20)],
    "child_update_laggards": [(1, "B", 10000, 10), (2, "A", 10000, 30), (3, "C", 30000, 50)],
    "biometric_workload_top": [(1, "C", 15000, 15000, 30000), (2, "A", 3000, 7000, 10000),
                               (3, "B", 1000, 9000, 10000)],
    "growth_maturity_shares": [("A", 10000, 15000, 25, THIRD / 2, 25, THIRD), ("B", 20000, 30000, 50, THIRD, 25, THIRD),
                               ("C", 10000, 45000, 25, 50, 25, THIRD)],
    "churn_index": [
        ("highest", 1, "B", 10000, 20000, 2), ("highest", 2, "A", 10000, 5000, 0.5), ("highest", 3, "C", 30000, 15000, 0.5),
        ("lowest", 1, "A", 10000, 5000, 0.5), ("lowest", 2, "C", 30000, 15000, 0.5), ("lowest", 3, "B", 10000, 20000, 2)],
    # Lines: 30,000 - x, and (90,000 + 2 x) / 7.
    "volume_trendlines": [
        ("bio_on_enrol", "A", 10000, 10000, -1, 30000, 0.25, 20000, -10000),
        ("bio_on_enrol", "B", 20000, 10000, -1, 30000, 0.25, 10000, 0),
        ("bio_on_enrol", "C", 10000, 30000, -1, 30000, 0.25, 20000, 10000),
        ("bio_on_demo", "A", 5000, 10000, 2 / 7, 90000 / 7, 1 / 28, 100000 / 7, -30000 / 7),
        ("bio_on_demo", "B", 20000, 10000, 2 / 7, 90000 / 7, 1 / 28, 130000 / 7, -60000 / 7),
        ("bio_on_demo", "C", 15000, 30000, 2 / 7, 90000 / 7, 1 / 28, 120000 / 7, 90000 / 7)],
    "volume_histograms": [
        (metric, i + 1, 10000 + i * width, 10000 + (i + 1) * width, {0: 2, 14: 1}.get(i, 0))
        for metric, width in (("enrol", 10000 / 15), ("bio", 20000 / 15)) for i in range(15)],
    "volume_distribution": [("enrol", 3, math.sqrt(3), [], FEW, None), ("bio", 3, math.sqrt(3), [], FEW, None)],
    "biometric_pincode_risk": [("1", 10000, 0.3, GAP), ("2", 10000, 0.1, GAP), ("3", 30000, 0.5, GAP)],
    "enrolment_pincode_risk": [("1", 8000, 0.25, FRAUD), ("2", 15000, 2 / 3, FRAUD), ("3", 6000, 2 / 3, FRAUD)],
    "demographic_pincode_risk": [("1", 5000, 0.8, MILL), ("2", 20000, 0.5, MILL), ("3", 15000, 2 / 3, MILL)],
    "daily_volume": [("enrolment", FIRST, 30000), ("enrolment", FIFTH, 10000), ("biometric", FIRST, 20000),
                     ("biometric", FIFTH, 30000), ("demographic", FIRST, 40000)],
}


@pytest.fixture(scope="module")
def tables(spark, tmp_path_factory) -> str:
    folder = str(tmp_path_factory.mktemp("feeds"))
    for name, rows in ROWS.items():
        feed = FEEDS[name]
        columns = ["date", "state", "district", "pincode", *feed.measures]
        landed = [{**dict(zip(columns, row)), "source_file": f"landing/{name}_drop_1.csv"} for row in rows]
        spark.createDataFrame([tuple(r.get(f.name) for f in feed_schema(feed)) for r in landed],
                              feed_schema(feed)).write.parquet(feed_path(folder, name))
    return folder


@pytest.mark.parametrize("name", sorted(EXPECTED))
def test_table_equals_the_one_worked_out_by_hand(spark, tables, name):
    # Text, dates and, in histograms, the bin tell all rows of a table apart.
    def key(row):
        return [str(v) for v in row if isinstance(v, (str, dt.date))], row[1] if "hist" in name else 0

    got = sorted((tuple(r) for r in getattr(jobs, name)(spark, tables).collect()), key=key)
    want = sorted(EXPECTED[name], key=key)
    assert len(got) == len(want)
    for row, expected in zip(got, want):
        for value, right in zip(row, expected, strict=True):
            assert value == (pytest.approx(right) if isinstance(right, (int, float)) else right), row
