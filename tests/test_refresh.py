"""Dashboard refresh builds every page table and writes each run apart, and
each page equals the job that computes it alone."""

from __future__ import annotations

import math
import os
import tempfile

from enrolytics import jobs
from enrolytics.plans import multivariate
from enrolytics.plans.refresh import dashboard_tables, load_clean_feeds, refresh_dashboard


def test_refresh_writes_every_page_once(spark, odd_dir):
    out = tempfile.mkdtemp(prefix="refresh-")
    summary = {(r.page, r.table): r.row_count
               for r in refresh_dashboard(spark, odd_dir, out).collect()}
    assert ("overview", "record_counts") in summary and summary[("overview", "record_counts")] == 3
    assert summary[("viewer", "browse_page")] <= 100
    runs = os.listdir(out)
    assert len(runs) == 1
    written = {(p, t) for p in os.listdir(os.path.join(out, runs[0]))
               for t in os.listdir(os.path.join(out, runs[0], p))}
    assert written == set(summary)


SAME_AS_JOB = {
    ("overview", "record_counts"): "record_counts",
    ("enrolment", "child_share_top"): "child_share_top",
    ("enrolment", "adult_risk_top"): "adult_risk_top",
    ("biometric", "child_update_laggards"): "child_update_laggards",
    ("biometric", "biometric_workload_top"): "biometric_workload_top",
    ("districts", "child_gap_districts"): "child_gap_districts",
    ("districts", "ghost_districts"): "ghost_districts",
    ("growth", "growth_maturity_shares"): "growth_maturity_shares",
    ("churn", "churn_index"): "churn_index",
    ("anomalies", "pincode_anomalies"): "pincode_anomalies",
    ("forecast", "volume_forecast"): "volume_forecast",
    ("forecast", "forecast_trend"): "forecast_trend",
    ("viewer", "browse_page"): "browse_page",
}


def _rows(df):
    def norm(v):
        return round(v, 9) if isinstance(v, float) and not math.isnan(v) else v
    return sorted((tuple(norm(v) for v in r) for r in df.collect()), key=repr)


def test_pages_equal_the_jobs_that_compute_them_alone(spark, odd_dir, tmp_path):
    tables = dashboard_tables(load_clean_feeds(spark, odd_dir, str(tmp_path / "copy")))
    assert set(SAME_AS_JOB) <= set(tables)
    for page, job in SAME_AS_JOB.items():
        alone = getattr(jobs, job)(spark, odd_dir)
        assert tables[page].columns == alone.columns, page
        assert _rows(tables[page]) == _rows(alone), page
    volumes = jobs.dashboard_service_volumes(spark, odd_dir)
    assert _rows(tables[("multivariate", "log_volumes")]) == _rows(
        multivariate.log_volumes(volumes))
