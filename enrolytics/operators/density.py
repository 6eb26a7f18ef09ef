"""Gaussian kernel density on an even grid, its interior peaks, and a
distribution-shape label built on them.

Each value row is expanded to the grid points and the kernel is averaged by
(group, point); the partial aggregate collapses the expansion inside each
task, so only ``groups x points`` rows are shuffled. Peaks are found with
windows over the 200 grid rows of a group.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from .stats import BROADCAST_GROUP_LIMIT, sample_skewness

GRID_POINTS = 200
MIN_ROWS = 5

INSUFFICIENT = "Insufficient data for pattern analysis."
NO_DATA = "No data available."
UNIMODAL = "Unimodal (Single Peak)"
BIMODAL = "Bimodal (Two Peaks)"
MULTIMODAL = "Multimodal (Complex)"
FLAT = "Uniform/Flat"
RIGHT = "Right (Positive)"
LEFT = "Left (Negative)"
NORMAL = "Normal"


def kde_grid(df: DataFrame, by: Sequence[str], value: str,
             points: int = GRID_POINTS, max_groups: int | None = None) -> DataFrame:
    """(by..., point, x, density) per group with at least ``MIN_ROWS`` values
    and a non-zero spread. Bandwidth is Scott's rule, ``h = sd * n^(-1/5)``.

    Each value needs its group's statistics (one row per group). When the
    caller knows the number of groups (``max_groups``) and it is small, that
    table is broadcast; otherwise the join is keyed and adaptive execution
    sizes it at run time."""
    by = list(by)
    vals = df.where(F.col(value).isNotNull()).select(*by, F.col(value).cast("double").alias("v"))
    stats = vals.groupBy(*by).agg(
        F.count(F.lit(1)).alias("_n"), F.stddev_samp("v").alias("_s"),
        F.min("v").alias("_lo"), F.max("v").alias("_hi"))
    stats = stats.where((F.col("_n") >= MIN_ROWS) & (F.col("_s") > 0)).withColumn(
        "_h", F.col("_s") * F.pow(F.col("_n").cast("double"), F.lit(-0.2)))
    if max_groups is not None and max_groups <= BROADCAST_GROUP_LIMIT:
        stats = F.broadcast(stats)
    expanded = vals.join(stats, by).select(
        *by, "v", "_lo", "_hi", "_h",
        F.explode(F.sequence(F.lit(0), F.lit(points - 1))).alias("point"))
    x = F.col("_lo") + F.col("point") * (F.col("_hi") - F.col("_lo")) / F.lit(float(points - 1))
    kernel = F.exp(F.lit(-0.5) * F.pow((F.col("x") - F.col("v")) / F.col("_h"), 2))
    dens = expanded.withColumn("x", x).groupBy(*by, "point", "x", "_h").agg(
        F.avg(kernel).alias("_k"))
    return dens.select(*by, F.col("point").cast("int").alias("point"), "x",
                       (F.col("_k") / (F.col("_h") * F.lit(math.sqrt(2 * math.pi))))
                       .alias("density"))


def mark_peaks(grid: DataFrame, by: Sequence[str]) -> DataFrame:
    """Add ``is_peak``: the middle point (rounded down) of a run of equal
    values higher than the runs on both sides. Densities are compared after
    dividing by the group maximum and rounding to 12 places, so summation
    noise on flat stretches does not invent peaks. End points never peak."""
    by = list(by)
    w_all = Window.partitionBy(*by)
    w_ord = Window.partitionBy(*by).orderBy("point")
    rel = F.round(F.col("density") / F.max("density").over(w_all), 12)
    g = grid.withColumn("_rel", rel)
    g = g.withColumn("_new", F.when(F.lag("_rel").over(w_ord) == F.col("_rel"), 0).otherwise(1))
    g = g.withColumn("_run", F.sum("_new").over(
        w_ord.rowsBetween(Window.unboundedPreceding, Window.currentRow)))
    runs = g.groupBy(*by, "_run").agg(
        F.min("point").alias("_start"), F.max("point").alias("_end"),
        F.first("_rel").alias("_val"))
    w_run = Window.partitionBy(*by).orderBy("_run")
    runs = runs.withColumn("_prev", F.lag("_val").over(w_run)).withColumn(
        "_next", F.lead("_val").over(w_run))
    peaks = runs.where((F.col("_val") > F.col("_prev")) & (F.col("_val") > F.col("_next")))
    peaks = peaks.select(*by, F.floor((F.col("_start") + F.col("_end")) / 2).cast("int")
                         .alias("point"), F.lit(True).alias("_peak"))
    out = grid.join(peaks, [*by, "point"], "left")
    return out.withColumn("is_peak", F.coalesce(F.col("_peak"), F.lit(False))).drop("_peak")


def density_curve(df: DataFrame, by: Sequence[str], value: str,
                  points: int = GRID_POINTS, max_groups: int | None = None) -> DataFrame:
    """Density grid with peak marks; no rows for small or constant groups."""
    grid = kde_grid(df, by, value, points, max_groups)
    return mark_peaks(grid, by).select(*by, "point", "x", "density", "is_peak")


def distribution_shape(df: DataFrame, by: Sequence[str], value: str,
                       points: int = GRID_POINTS, max_groups: int | None = None) -> DataFrame:
    """Per group: n, skew, ascending peak positions, peak count, shape label
    and, for unimodal shapes only, the skew direction.

    A group of fewer than five rows is insufficient; a constant group is
    flat; otherwise the label follows the number of density peaks.
    """
    by = list(by)
    base = df.groupBy(*by).agg(
        F.count(F.lit(1)).alias("n"), F.count(value).alias("_nn"),
        sample_skewness(value).alias("skew"),
        F.stddev_samp(value).alias("_s"))
    curve = density_curve(df, by, value, points, max_groups)
    peaks = curve.where("is_peak").groupBy(*by).agg(
        F.array_sort(F.collect_list("x")).alias("_peaks"))
    out = base.join(peaks, by, "left").withColumn(
        "peaks", F.coalesce(F.col("_peaks"), F.array().cast("array<double>")))
    k = F.size("peaks")
    shape = (F.when(F.col("n") < MIN_ROWS, F.lit(INSUFFICIENT))
             .when(F.col("_nn") == 0, F.lit(NO_DATA))
             .when(k == 1, F.lit(UNIMODAL))
             .when(k == 2, F.lit(BIMODAL))
             .when(k > 2, F.lit(MULTIMODAL))
             .otherwise(F.lit(FLAT)))
    out = out.withColumn("shape", shape)
    direction = (F.when(F.col("skew") > 1, F.lit(RIGHT))
                 .when(F.col("skew") < -1, F.lit(LEFT)).otherwise(F.lit(NORMAL)))
    out = out.withColumn("skew_direction",
                         F.when(F.col("shape") == UNIMODAL, direction))
    out = out.withColumn("peak_count", F.when(F.col("n") >= MIN_ROWS, k.cast("int")))
    return out.select(*by, "n", "skew", "peaks", "peak_count", "shape", "skew_direction")
