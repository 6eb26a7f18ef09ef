"""Model-backed queries on the real tables: their fixed parts are exact
round trips of the series and features they start from, and their laws hold."""

from __future__ import annotations

import datetime as dt
import math

import numpy as np
import pandas as pd
import pytest

from enrolytics import jobs


@pytest.fixture(scope="module")
def labels(spark, sf_dir):
    return jobs.pincode_outlier_labels(spark, sf_dir).toPandas()


def test_forecast_rows_extend_the_daily_series(spark, sf_dir):
    fc = jobs.volume_forecast(spark, sf_dir).toPandas()
    daily = jobs.daily_volume(spark, sf_dir).toPandas()
    hist = fc[~fc.is_forecast][["feed", "ds", "y"]]
    counts = daily.groupby("feed").ds.nunique()
    kept = daily[daily.feed.isin(counts[counts > 30].index)]
    pd.testing.assert_frame_equal(
        hist.sort_values(["feed", "ds"]).reset_index(drop=True).astype({"y": "int64"}),
        kept.sort_values(["feed", "ds"]).reset_index(drop=True)[["feed", "ds", "y"]]
        .astype({"y": "int64"}))
    for feed, grp in fc[fc.is_forecast].groupby("feed"):
        last = kept[kept.feed == feed].ds.max()
        assert sorted(grp.ds) == [last + dt.timedelta(days=i) for i in range(1, 31)]
        assert grp.y.isna().all()
    assert (fc.yhat_lower <= fc.yhat).all() and (fc.yhat <= fc.yhat_upper).all()


def test_state_forecasts_follow_the_length_rule(spark, sf_dir):
    fc = jobs.state_volume_forecast(spark, sf_dir).toPandas()
    daily = jobs.state_daily_volume(spark, sf_dir).toPandas()
    sizes = daily.groupby(["feed", "state"]).ds.nunique()
    expected = {k: n + 30 for k, n in sizes.items() if n > 30}
    got = fc.groupby(["feed", "state"]).size().to_dict()
    assert got == expected
    assert (fc.yhat_lower <= fc.yhat).all() and (fc.yhat <= fc.yhat_upper).all()


def test_outlier_labels_keep_the_features_and_the_laws(spark, sf_dir, labels):
    risk = pd.concat([jobs.biometric_pincode_risk(spark, sf_dir).toPandas().assign(feed="biometric"),
                      jobs.enrolment_pincode_risk(spark, sf_dir).toPandas().assign(feed="enrolment"),
                      jobs.demographic_pincode_risk(spark, sf_dir).toPandas()
                      .assign(feed="demographic")])
    key = ["feed", "pincode"]
    merged = risk.merge(labels, on=key, suffixes=("", "_l"), how="outer", indicator=True)
    assert (merged._merge == "both").all()
    assert (merged.total == merged.total_l).all()
    assert ((merged.ratio - merged.ratio_l).abs() < 1e-12).all()
    for _, grp in labels.groupby("feed"):
        out, inl = grp[grp.label == -1], grp[grp.label == 1]
        assert len(out) <= math.ceil(0.05 * len(grp))
        assert ((grp.label == -1) == (grp.score > np.percentile(grp.score, 95))).all()
        assert out.score.min() > inl.score.max()
        assert grp.score.between(0, 1, inclusive="right").all()


def test_anomalies_are_the_largest_outliers(spark, sf_dir, labels):
    got = jobs.pincode_anomalies(spark, sf_dir).toPandas()
    risk_reason = {"biometric": "Compliance Gap (Zero Child Updates)",
                   "enrolment": "Adult Catch-up / Potential Fraud",
                   "demographic": "Mass Address Update Mill"}
    want = (labels[labels.label == -1].sort_values(["feed", "total", "pincode"],
                                                   ascending=[True, False, True])
            .groupby("feed").head(10))
    want = want.assign(rank=want.groupby("feed").cumcount() + 1,
                       reason=want.feed.map(risk_reason))
    cols = ["feed", "rank", "pincode", "total", "ratio", "reason"]
    pd.testing.assert_frame_equal(
        got[cols].sort_values(["feed", "rank"]).reset_index(drop=True),
        want[cols].sort_values(["feed", "rank"]).reset_index(drop=True), check_dtype=False)
