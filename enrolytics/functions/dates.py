"""Day-first date text to ``DATE``.

Both parsers accept only the whole text in one of the listed shapes and only
real calendar days (``31-02-2024`` is rejected). Everything else becomes
NULL. A regular expression checks the shape first because Spark's pattern
parser is lenient about digit counts (it reads ``001-03-2025``).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# (shape the whole text must have, Spark datetime pattern that reads it)
DAY_FIRST_DASH = (r"^[0-9]{1,2}-[0-9]{1,2}-[0-9]{4}\z", "d-M-yyyy")
DAY_FIRST_SLASH = (r"^[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}\z", "d/M/yyyy")
ISO_DAY = (r"^[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}\z", "yyyy-M-d")

DASHBOARD_DATE_FORMATS = (DAY_FIRST_DASH, DAY_FIRST_SLASH, ISO_DAY)


def parse_formats(col: Column, formats) -> Column:
    """First format whose shape matches the text, parsed strictly."""
    out = None
    for shape, pattern in formats:
        cond = col.rlike(shape)
        value = F.try_to_date(col, pattern)
        out = F.when(cond, value) if out is None else out.when(cond, value)
    return out


def parse_day_month_year(col: Column) -> Column:
    """Strict ``d-M-yyyy``: one- or two-digit day and month, four-digit year."""
    return parse_formats(col, (DAY_FIRST_DASH,))


def parse_day_first(col: Column) -> Column:
    """``d-M-yyyy``, ``d/M/yyyy`` or ``yyyy-M-d``, as the dashboard accepts."""
    return parse_formats(col, DASHBOARD_DATE_FORMATS)


def month_name(col: Column) -> Column:
    """Full English month name, such as ``January``."""
    return F.date_format(col, "MMMM")


def iso_date(col: Column) -> Column:
    """``yyyy-MM-dd`` text."""
    return F.date_format(col, "yyyy-MM-dd")
