"""Null-safe arithmetic and labelling expressions shared by the analyses.

Rules: division by zero gives NULL (never NaN or infinity, which would rank
first and compare as "high"); a NULL comparison takes the "else" branch.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F


def col_(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def ratio(a: str | Column, b: str | Column) -> Column:
    """``a / b`` as a double; NULL when ``b`` is 0 or either side is NULL."""
    return F.try_divide(col_(a).cast("double"), col_(b).cast("double"))


def pct(a: str | Column, b: str | Column) -> Column:
    """``a / b * 100``, divided first and then scaled; NULL when ``b`` is 0."""
    return ratio(a, b) * F.lit(100.0)


def ratio_or_zero(a: str | Column, b: str | Column) -> Column:
    """``a / b`` when ``b > 0``, else 0.0."""
    return F.when(col_(b) > 0, ratio(a, b)).otherwise(F.lit(0.0))


def is_true(cond: Column) -> Column:
    """A predicate with NULL read as false."""
    return F.coalesce(cond, F.lit(False))


def compare_label(a: str | Column, b: str | Column, yes: str, no: str) -> Column:
    """``yes`` when ``a > b``; ties and NULLs give ``no``."""
    return F.when(is_true(col_(a) > col_(b)), F.lit(yes)).otherwise(F.lit(no))


def band(value: str | Column, cuts: Sequence[tuple[float, str]], otherwise: str) -> Column:
    """First label whose strict lower cut the value exceeds, else ``otherwise``.

    ``cuts`` are tried in order, so list them from the highest cut down.
    """
    v = col_(value)
    out = None
    for cut, label in cuts:
        cond = is_true(v > F.lit(cut))
        out = F.when(cond, F.lit(label)) if out is None else out.when(cond, F.lit(label))
    return out.otherwise(F.lit(otherwise)) if out is not None else F.lit(otherwise)


def row_total(cols: Iterable[str | Column], skip_nulls: bool = False) -> Column:
    """Add across columns: NULL propagates unless ``skip_nulls``."""
    parts = [col_(c) for c in cols]
    if skip_nulls:
        parts = [F.coalesce(p, F.lit(0)) for p in parts]
    total = parts[0]
    for p in parts[1:]:
        total = total + p
    return total


def log_volume(c: str | Column) -> Column:
    """``ln(1 + x)``."""
    return F.log1p(col_(c).cast("double"))
