"""Every analysis that has a reference SQL statement must return the same
rows as that statement run on DuckDB, on the regular tables and on the small
copy with nulls, repeated rows and repeated keys."""

from __future__ import annotations

import pytest

from enrolytics import jobs
from enrolytics.catalog import REFERENCE_SQL

from .oracle import assert_same, duckdb_rows

CASES = sorted(REFERENCE_SQL)


@pytest.mark.parametrize("name", CASES)
def test_matches_reference_sql(spark, sf_dir, name):
    got = getattr(jobs, name)(spark, sf_dir)
    assert_same(got, duckdb_rows(sf_dir, REFERENCE_SQL[name]))


@pytest.mark.parametrize("name", CASES)
def test_matches_reference_sql_on_odd_rows(spark, odd_dir, name):
    got = getattr(jobs, name)(spark, odd_dir)
    assert_same(got, duckdb_rows(odd_dir, REFERENCE_SQL[name]))
