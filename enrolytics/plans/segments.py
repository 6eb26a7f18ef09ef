"""Districts grouped by how much of each service they use."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.arith import log_volume, row_total
from ..functions.places import standard_places
from ..operators.aggregate import sum_or_zero
from ..operators.clustering import with_segments
from ..sources.feeds import FEEDS

DISTRICT = ["state", "district"]
LOGS = {"enrolment": "log_enrol", "biometric": "log_bio", "demographic": "log_demo"}


def district_logs(clean: dict[str, DataFrame]) -> DataFrame:
    """Log volumes of every district with rows in all three feeds, by standard names."""
    parts = []
    for name, df in clean.items():
        typed = df.groupBy(*DISTRICT).agg(
            sum_or_zero(row_total(FEEDS[name].measures, skip_nulls=True), "n"))
        parts.append(standard_places(typed).where("state is not null and district is not null").groupBy(
            *DISTRICT).agg(log_volume(F.sum("n")).alias(LOGS[name])))
    return reduce(lambda a, b: a.join(b, DISTRICT), parts)


def district_segments(logs: DataFrame, k: int = 4) -> DataFrame:
    """``logs`` (see :func:`district_logs`) with the district's ``segment``, of ``k``;
    segment 1 has the largest mean log enrolment."""
    return with_segments(logs.select(*DISTRICT, *LOGS.values()), list(LOGS.values()), k)
