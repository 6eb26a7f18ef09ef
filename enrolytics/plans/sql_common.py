"""Shared SQL fragments for the reference queries that test the analyses.

Each analysis module keeps, beside its DataFrame code, a top-level SQL
constant stating what it returns. The constants run on DuckDB over views
named after the landed tables (``enrolment_feed``, ``biometric_feed``,
``demographic_feed``) and are built from these fragments, which restate the
two ways of reading a feed.
"""

from __future__ import annotations


def _parse_day_first(col: str) -> str:
    return f"""CASE
      WHEN regexp_full_match({col}, '[0-9]{{1,2}}-[0-9]{{1,2}}-[0-9]{{4}}')
        THEN CAST(try_strptime({col}, '%d-%m-%Y') AS DATE)
      WHEN regexp_full_match({col}, '[0-9]{{1,2}}/[0-9]{{1,2}}/[0-9]{{4}}')
        THEN CAST(try_strptime({col}, '%d/%m/%Y') AS DATE)
      WHEN regexp_full_match({col}, '[0-9]{{4}}-[0-9]{{1,2}}-[0-9]{{1,2}}')
        THEN CAST(try_strptime({col}, '%Y-%m-%d') AS DATE)
    END"""


def _parse_dmy(col: str) -> str:
    return f"""CASE
      WHEN regexp_full_match({col}, '[0-9]{{1,2}}-[0-9]{{1,2}}-[0-9]{{4}}')
        THEN CAST(try_strptime({col}, '%d-%m-%Y') AS DATE)
    END"""


FILE_NAME = "regexp_extract(source_file, '[^/]*$')"

# Report reading: all rows, dates unchecked; enrolment only from drops
# spelled 'enrolment'.
REPORT_CTES = f"""
e AS (SELECT * FROM enrolment_feed WHERE contains({FILE_NAME}, 'enrolment')),
b AS (SELECT * FROM biometric_feed),
d AS (SELECT * FROM demographic_feed)"""

# Dashboard reading: day-first dates, undated rows dropped, enrolment from
# 'enrolment' drops or, only when those give no dated row, 'enrollment' drops.
DASHBOARD_CTES = f"""
e_dated AS (
  SELECT * REPLACE ({_parse_day_first('date')} AS date),
         {FILE_NAME} AS _file
  FROM enrolment_feed),
e_has_primary AS (
  SELECT count(*) > 0 AS yes FROM e_dated
  WHERE date IS NOT NULL AND contains(_file, 'enrolment')),
ie AS (
  SELECT e_dated.* EXCLUDE (_file) FROM e_dated, e_has_primary
  WHERE date IS NOT NULL
    AND CASE WHEN e_has_primary.yes THEN contains(_file, 'enrolment')
             ELSE contains(_file, 'enrollment') END),
ib AS (
  SELECT * REPLACE ({_parse_day_first('date')} AS date) FROM biometric_feed
  WHERE contains({FILE_NAME}, 'biometric')
    AND {_parse_day_first('date')} IS NOT NULL),
id AS (
  SELECT * REPLACE ({_parse_day_first('date')} AS date) FROM demographic_feed
  WHERE contains({FILE_NAME}, 'demographic')
    AND {_parse_day_first('date')} IS NOT NULL)"""

PARSE_DMY = _parse_dmy
PARSE_DAY_FIRST = _parse_day_first


def with_report(body: str) -> str:
    return f"WITH {REPORT_CTES},\n{body}"


def with_dashboard(body: str) -> str:
    return f"WITH {DASHBOARD_CTES},\n{body}"
