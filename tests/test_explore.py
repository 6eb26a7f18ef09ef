"""Data viewer pages cover the table exactly once; chart-builder checks and
a pandas count of every chart kind."""

from __future__ import annotations

import datetime as dt

import numpy as np
import pandas as pd
import pytest

from enrolytics import jobs
from enrolytics.plans.explore import browse_page, explore_xy
from enrolytics.sources.feeds import ENROLMENT


def test_pages_cover_every_row_once(spark, odd_dir):
    clean = jobs.ingest_enrolment_feed(spark, odd_dir).cache()
    total = clean.count()
    size = max(37, total // 6 + 1)
    pages = -(-total // size)
    seen = []
    for p in range(1, pages + 2):
        rows = browse_page(clean, ENROLMENT, page=p, size=size).collect()
        if p <= pages:
            assert len(rows) == (size if p < pages else total - size * (pages - 1))
        else:
            assert rows == []
        seen.extend(r.row_number for r in rows)
    assert sorted(seen) == list(range(1, total + 1))
    everything = clean.groupBy().count().first()[0]
    assert everything == total
    clean.unpersist()


def test_page_rows_follow_the_viewer_order(spark, odd_dir):
    clean = jobs.ingest_enrolment_feed(spark, odd_dir)
    rows = sorted(browse_page(clean, ENROLMENT, page=2, size=50).collect(),
                  key=lambda r: r.row_number)
    keys = [(r.date, r.state or "￿") for r in rows]
    assert keys == sorted(keys)
    assert [r.row_number for r in rows] == list(range(51, 101))


def test_explore_checks_axes(spark, odd_dir):
    clean = jobs.ingest_enrolment_feed(spark, odd_dir)
    with pytest.raises(ValueError):
        explore_xy(clean, "age_0_5", "age_0_5", "scatter")
    with pytest.raises(ValueError):
        explore_xy(clean, "pincode", "age_0_5", "bar")
    with pytest.raises(ValueError):
        explore_xy(clean, "date", "age_0_5", "histogram")
    bars = explore_xy(clean, "date", "age_5_17", "bar")
    assert bars.columns == ["date", "age_5_17"]
    hist = explore_xy(clean, "age_18_greater", "age_5_17", "histogram").collect()
    assert len(hist) == 15
    assert sum(r["count"] for r in hist) == clean.where("age_18_greater IS NOT NULL").count()
    assert explore_xy(clean, "state", "age_0_5", "scatter").count() == clean.count()


def test_page_inside_a_group_of_copies(spark):
    # Made-up rows for the test: one row repeated 250 times between two others.
    loaded = dt.datetime(2025, 3, 2, tzinfo=dt.timezone.utc)
    day = dt.date(2025, 3, 1)
    row = (day, "S", "D", "110001", 1, 2, 3, "enrolment_drop.csv", loaded)
    rows = [(day, "A", "D", "110001", 1, 1, 1, "enrolment_drop.csv", loaded)] + [row] * 250 + [
        (day, "T", "D", "110001", 1, 1, 1, "enrolment_drop.csv", loaded)]
    clean = spark.createDataFrame(rows, "date date, state string, district string, "
                                        "pincode string, age_0_5 long, age_5_17 long, "
                                        "age_18_greater long, source_file string, "
                                        "loaded_at timestamp")
    page2 = sorted(browse_page(clean, ENROLMENT, page=2).collect(), key=lambda r: r.row_number)
    assert [r.row_number for r in page2] == list(range(101, 201))
    assert {r.state for r in page2} == {"S"}
    page3 = sorted(browse_page(clean, ENROLMENT, page=3).collect(), key=lambda r: r.row_number)
    assert [r.state for r in page3][-1] == "T" and len(page3) == 52


def test_every_chart_kind_matches_a_pandas_count(spark, odd_dir):
    clean = jobs.ingest_enrolment_feed(spark, odd_dir)
    pdf = clean.toPandas()

    pairs = explore_xy(clean, "date", "age_5_17", "line").toPandas()
    assert len(pairs) == len(pdf)

    bars = {r.state: r.age_0_5 for r in explore_xy(clean, "state", "age_0_5", "bar").collect()}
    by_state = pdf.groupby("state", dropna=False)["age_0_5"]
    expected = {(None if pd.isna(k) else k): (None if v.isna().all() else int(v.sum()))
                for k, v in by_state}
    assert bars == expected

    counts = {r.district: r["count"]
              for r in explore_xy(clean, "district", "age_0_5", "histogram").collect()}
    sizes = pdf.groupby("district", dropna=False).size()
    assert counts == {(None if pd.isna(k) else k): int(v) for k, v in sizes.items()}

    hist = explore_xy(clean, "age_18_greater", "age_5_17", "histogram").collect()
    values = pdf["age_18_greater"].dropna().astype(float).to_numpy()
    edges = np.linspace(values.min(), values.max(), 16)
    assert [r["count"] for r in sorted(hist, key=lambda r: r.bin)] == \
        np.histogram(values, bins=edges)[0].tolist()
