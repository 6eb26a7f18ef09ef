"""Each base report is written with its companions, which equal the jobs that
compute them alone."""

from __future__ import annotations

import os

import pytest

from enrolytics import jobs

from .oracle import Result, assert_same

COMPANIONS = {
    "enrolment_awareness": {"awareness_summary", "awareness_extremes", "awareness_long"},
    "biometric_compliance": {"compliance_summary", "compliance_extremes"},
    "district_deviation": {"district_summary", "district_extremes"},
    "maintenance_quadrants": {"growth_maintenance_correlation", "quadrant_summary",
                              "maintenance_ratio_extremes"},
    "maturity_matrix": {"maturity_summary", "zone_distribution", "maturity_leaders"},
    "monthly_profile": {"seasonality_summary"},
    "stability_ratio": {"stability_summary", "high_churn_states", "most_stable_states",
                        "stability_outliers"},
    "service_volumes": {"state_frequency", "normalized_bivariate", "log_volumes",
                        "state_profile"},
}


@pytest.mark.parametrize("report", COMPANIONS)
def test_report_is_written_with_its_companions(spark, odd_dir, tmp_path, report):
    written = getattr(jobs, report)(spark, odd_dir, str(tmp_path))
    assert set(os.listdir(tmp_path)) == {report} | COMPANIONS[report]
    assert not written.isEmpty()
    for name in COMPANIONS[report]:
        alone = getattr(jobs, name)(spark, odd_dir)
        assert_same(spark.read.parquet(str(tmp_path / name)), Result(alone.columns, alone.collect()))
