"""All reports in one run: the written tables equal the single jobs, and the
returned values equal the written tables."""

from __future__ import annotations

import pytest

from enrolytics import jobs
from enrolytics.plans.reports import REPORT_KEYS

from .oracle import Result, assert_same


@pytest.fixture(scope="module")
def reports(spark, odd_dir, tmp_path_factory):
    out = str(tmp_path_factory.mktemp("reports") / "out")
    return out, jobs.all_reports(spark, odd_dir, out).collect()


@pytest.mark.parametrize("name", sorted(REPORT_KEYS))
def test_written_report_equals_its_own_job(spark, odd_dir, reports, name):
    out, values = reports
    written = spark.read.parquet(f"{out}/{name}")
    alone = getattr(jobs, name)(spark, odd_dir)
    assert_same(written, Result(alone.columns, [tuple(r) for r in alone.collect()]))

    keys = REPORT_KEYS[name]
    want = {}
    for row in written.collect():
        key = tuple(str(row[k]) for k in keys) + ("",) * (2 - len(keys))
        for column in set(written.columns) - set(keys):
            want[(*key, column)] = row[column]
    got = {(v.key_1, v.key_2, v.column_name): v.number if v.text is None else v.text
           for v in values if v.table_name == name}
    assert got == want
