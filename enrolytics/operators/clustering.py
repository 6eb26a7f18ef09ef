"""K-means for tables of one row per place, from many starts at once.

Every start runs Lloyd's algorithm to its end in a task of its own, and the one
with the least squared distance wins. A task holds all distinct points: use this
for tables bounded by geography, not for raw rows.
"""

from __future__ import annotations

import sys
from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .aggregate import whole_table

# Functions of this module run inside Python workers; ship them by value so
# executors need not have the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

STARTS = 48
MOST_STEPS = 1000


def _squares(points: np.ndarray, centres: np.ndarray) -> np.ndarray:
    return ((points[:, None] - centres) ** 2).sum(axis=2)


def fit_centres(points: np.ndarray, weights: np.ndarray, k: int, seed: int) -> tuple[float, np.ndarray]:
    """Squared distance and centres, largest first coordinate first, of one start
    (Arthur and Vassilvitskii's seeding, then Lloyd's steps until nothing moves)."""
    if len(points) <= k:
        return 0.0, points[::-1]
    rng = np.random.default_rng(seed)
    centres = points[[rng.choice(len(points), p=weights / weights.sum())]]
    while len(centres) < k:
        odds = _squares(points, centres).min(axis=1) * weights
        centres = np.vstack([centres, points[rng.choice(len(points), p=odds / odds.sum())]])
    nearest = np.full(len(points), -1)
    for _ in range(MOST_STEPS):
        before, nearest = nearest, _squares(points, centres).argmin(axis=1)
        if (before == nearest).all():
            break
        centres = np.array([np.average(points[nearest == i], axis=0, weights=weights[nearest == i])
                            if (nearest == i).any() else centres[i] for i in range(k)])
    cost = (_squares(points, centres).min(axis=1) * weights).sum()
    return float(cost), centres[np.lexsort(centres.T[::-1])[::-1]]


def with_segments(rows: DataFrame, columns: Sequence[str], k: int) -> DataFrame:
    """``rows`` with a column ``segment``: the number from 1 of the nearest centre among
    the best ``k``, counted from the largest mean of the first column.

    ``columns`` hold doubles without NULL. Equal points share a segment, and with
    ``k`` or fewer different points each has its own. Neither the order of rows nor
    their partitions matter.
    """
    columns = list(columns)

    def fit(start: pd.DataFrame) -> pd.DataFrame:
        start = start.sort_values(columns)
        seed = int(start["start"].iloc[0])
        cost, centres = fit_centres(start[columns].to_numpy(), start["weight"].to_numpy(float), k, seed)
        return pd.DataFrame({"start": [seed], "cost": [cost], "centres": [centres.tolist()]})

    points = rows.groupBy(*columns).agg(F.count("*").alias("weight"))
    fits = points.withColumn("start", F.explode(F.sequence(F.lit(0), F.lit(STARTS - 1)))).groupBy(
        "start").applyInPandas(fit, "start int, cost double, centres array<array<double>>")
    best = whole_table(fits, centres=F.min_by("centres", F.struct("cost", "start")))["centres"]
    squares = F.transform("_centres", lambda centre, i: F.struct(sum(
        (F.pow(F.col(c) - centre[j], F.lit(2.0)) for j, c in enumerate(columns)), F.lit(0.0)).alias("far"),
        (i + 1).cast("int").alias("segment")))
    return rows.withColumn("_centres", best).withColumn(
        "segment", F.array_min(squares)["segment"]).drop("_centres")
