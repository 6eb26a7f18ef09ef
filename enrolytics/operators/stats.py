"""Regression lines, fixed-width histograms, bias-corrected skewness and
exact order statistics.

All statistics are ordinary grouped aggregates, so many series (metrics,
states) are handled by one job through the ``by`` keys. Order statistics
(exact percentiles, the k-th largest value) are found without gathering a
group in one task; see :func:`order_statistics`.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..session import materialize


def ols_lines(df: DataFrame, by: Sequence[str], x: str, y: str) -> DataFrame:
    """Least-squares line of ``y`` on ``x`` per group, with fitted value and
    residual per row. Slope, intercept and r2 are NULL when ``x`` is constant.
    """
    # Sums of distances from the smallest values are exact for whole numbers, so
    # the order of the rows does not move a point off its line.
    pairs = df.where(F.col(x).isNotNull() & F.col(y).isNotNull())
    least = pairs.groupBy(*by).agg(F.min(x).cast("double").alias("_x0"),
                                   F.min(y).cast("double").alias("_y0"))
    u, v, n = F.col(x) - F.col("_x0"), F.col(y) - F.col("_y0"), F.count("*")
    spread = lambda a, b: n * F.sum(a * b) - F.sum(a) * F.sum(b)
    slope = F.col("_xy") / F.nullif("_xx", F.lit(0.0))
    fits = pairs.join(least, list(by)).groupBy(*by, "_x0", "_y0").agg(
        spread(u, u).alias("_xx"), spread(u, v).alias("_xy"), spread(v, v).alias("_yy"),
        F.sum(u).alias("_u"), F.sum(v).alias("_v"), n.alias("_n")).select(
        *by, slope.alias("slope"),
        (F.col("_y0") + (F.col("_v") - slope * F.col("_u")) / F.col("_n")
         - slope * F.col("_x0")).alias("intercept"),
        F.when(F.col("_xx") == 0, None).when(F.col("_yy") == 0, 1.0).otherwise(
            slope * F.col("_xy") / F.col("_yy")).alias("r2"))
    out = df.join(fits, list(by), "left")
    fitted = F.col("intercept") + F.col("slope") * F.col(x)
    return out.withColumn("fitted", fitted).withColumn("residual", F.col(y) - F.col("fitted"))


def sample_skewness(c: str) -> Column:
    """Bias-corrected sample skewness G1; 0 for constant data, NULL for n < 3.

    Spark's ``skewness`` is the population estimator g1 (NULL on constant
    data), so it is scaled by ``sqrt(n (n - 1)) / (n - 2)``.
    """
    n = F.count(c).cast("double")
    g1 = F.coalesce(F.skewness(c), F.lit(0.0))
    return F.when(n >= 3, g1 * F.sqrt(n * (n - 1)) / (n - 2))


# Per-group tables (one row per group) with at most this many rows are
# broadcast to row-level data; larger ones are joined by group key.
BROADCAST_GROUP_LIMIT = 100_000


def histogram(df: DataFrame, by: Sequence[str], value: str, bins: int = 15,
              count_name: str = "count", max_groups: int | None = None) -> DataFrame:
    """Equal-width bins from min to max per group; all bins listed, empty ones
    with 0. The maximum falls in the last bin; constant data fills bin 1.

    Each row needs its group's range, from a table of one row per group.
    That table is broadcast when it is small, so binning a single large
    series never sends every row to the one task of its group key. Its size
    is ``max_groups`` when the caller knows the groups by construction;
    otherwise the table is written once and counted.
    """
    vals = df.where(F.col(value).isNotNull())
    rng = vals.groupBy(*by).agg(F.min(value).cast("double").alias("_lo"),
                                F.max(value).cast("double").alias("_hi"))
    rng = rng.withColumn("_w", (F.col("_hi") - F.col("_lo")) / F.lit(float(bins)))
    if max_groups is None:
        rng = materialize(rng)
        max_groups = rng.count()
    ranges = F.broadcast(rng) if max_groups <= BROADCAST_GROUP_LIMIT else rng
    binned = vals.join(ranges, list(by)).withColumn(
        "bin",
        F.when(F.col("_w") == 0, F.lit(1)).otherwise(
            F.least(F.floor((F.col(value) - F.col("_lo")) / F.col("_w")).cast("int") + 1,
                    F.lit(bins))))
    counts = binned.groupBy(*by, "bin").agg(F.count(F.lit(1)).alias(count_name))
    grid = rng.select(*by, "_lo", "_w", F.explode(F.sequence(F.lit(1), F.lit(bins))).alias("bin"))
    out = grid.join(counts, [*by, "bin"], "left").select(
        *by, F.col("bin").cast("int").alias("bin"),
        (F.col("_lo") + (F.col("bin") - 1) * F.col("_w")).alias("bin_lower"),
        (F.col("_lo") + F.col("bin") * F.col("_w")).alias("bin_upper"),
        F.coalesce(F.col(count_name), F.lit(0).cast("bigint")).alias(count_name))
    return out


def sorted_with_positions(df: DataFrame, by: Sequence[str], value: str) -> DataFrame:
    """``df`` with ``_pos``, each row's 0-based position in the global order
    of (``by``, ``value``), NULL values first within a group.

    A range-partitioned global sort spreads every group, however large, over
    many tasks; a hash of each whole row ends the sort key, so even a value
    shared by a large part of the rows is split over tasks. Rows reach each
    task in order, so a row's position is the number of rows in earlier tasks
    (one count per task) plus its index inside the task. The sorted rows are
    written once, so every reader sees the same numbering.
    """
    spread = F.xxhash64(*[F.col(c) for c in df.columns])
    ordered = df.orderBy(*[F.col(b).asc() for b in by], F.col(value).asc(), spread)
    tagged = materialize(ordered.withColumn("_part", F.spark_partition_id())
                         .withColumn("_id", F.monotonically_increasing_id()))
    counts = tagged.groupBy("_part").agg(F.count(F.lit(1)).alias("_c"))
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    # One row per task of the sort: bounded by the partition count, not the data.
    offsets = counts.select("_part", F.coalesce(F.sum("_c").over(before), F.lit(0))
                            .alias("_offset"))
    # The in-task index is the low 33 bits of the monotonically increasing id.
    return tagged.join(F.broadcast(offsets), "_part").withColumn(
        "_pos", F.col("_offset") + F.col("_id")
        - F.shiftleft(F.col("_part").cast("long"), 33)).drop("_part", "_id", "_offset")


def order_statistics(df: DataFrame, by: Sequence[str], value: str,
                     positions: dict[str, Callable[[Column], Column]],
                     positioned: bool = False, max_groups: int | None = None) -> DataFrame:
    """Per group: ``n`` (non-null values) and, for each ``{name: position}``,
    the value at that 0-based position in ascending order, where ``position``
    maps the group's ``n`` to a whole number in ``[0, n - 1]``.

    Rows are numbered by :func:`sorted_with_positions` (skipped when
    ``positioned`` says ``df`` already carries ``_pos``). Per group only the
    first position and ``n`` are aggregated; the wanted rows are then found by
    joining on the global position, a unique key, so no group ever gathers in
    one task. When the caller knows the number of groups (``max_groups``) and
    it is small, the few wanted positions are broadcast and the numbered rows
    are not shuffled at all. Group keys must not be NULL.
    """
    by = list(by)
    pos = df if positioned else sorted_with_positions(df, by, value)
    groups = pos.where(F.col(value).isNotNull()).groupBy(*by).agg(
        F.min("_pos").alias("_start"), F.count(F.lit(1)).alias("n"))
    wanted = F.array(*[F.struct(F.lit(name).alias("name"),
                                (F.col("_start") + at(F.col("n")).cast("long")).alias("at"))
                       for name, at in positions.items()])
    targets = groups.select(*by, "n", F.explode(wanted).alias("_t")).select(
        *by, "n", F.col("_t.name").alias("_name"), F.col("_t.at").alias("_at"))
    picked = [F.max(F.when(F.col("_name") == name, F.col(value))).alias(name)
              for name in positions]
    if max_groups is not None and max_groups * len(positions) <= BROADCAST_GROUP_LIMIT:
        hits = pos.select("_pos", value).join(F.broadcast(targets), F.col("_pos") == F.col("_at"))
        found = hits.groupBy(*by).agg(*picked)
        return groups.select(*by, "n").join(F.broadcast(found), by, "left").select(
            *by, "n", *positions)
    hits = targets.join(pos.select("_pos", value), F.col("_at") == F.col("_pos"), "left")
    return hits.groupBy(*by, "n").agg(*picked)


def interpolated_percentile(df: DataFrame, by: Sequence[str], value: str, p: float,
                            extra: dict[str, Callable[[Column], Column]] | None = None,
                            positioned: bool = False, max_groups: int | None = None
                            ) -> DataFrame:
    """Per group: ``n``, the ``p``-th quantile ``percentile`` with linear
    interpolation between the two nearest ranks (as Spark's ``percentile``
    computes it), and any ``extra`` order statistics (see
    :func:`order_statistics` for ``positioned`` and ``max_groups``)."""
    def position(n: Column) -> Column:
        return (n - 1).cast("double") * F.lit(float(p))

    stats = order_statistics(df, by, value, {
        "_lo": lambda n: F.floor(position(n)), "_hi": lambda n: F.ceil(position(n)),
        **(extra or {})}, positioned, max_groups)
    pos = position(F.col("n"))
    lo, hi = F.floor(pos), F.ceil(pos)
    between = ((hi - pos) * F.col("_lo").cast("double")
               + (pos - lo) * F.col("_hi").cast("double"))
    exact = (lo == hi) | (F.col("_lo") == F.col("_hi"))
    return stats.withColumn(
        "percentile", F.when(exact, F.col("_lo").cast("double")).otherwise(between)).drop(
        "_lo", "_hi")
