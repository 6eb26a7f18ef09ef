"""Isolation forest (Liu, Ting and Zhou, ICDM 2008) as a Spark job.

* Sampling: tree ``t`` of a group takes the ``m = min(max_samples, n)`` rows
  with the smallest ``xxhash64(seed, t, key)``. The choice depends only on
  the keys, never on partitioning or row order. It is a ``row_number`` cut
  per (group, tree), which Spark limits inside each partition before the
  shuffle, so at most ``m`` rows per partition, group and tree move.
* Growing: each (group, tree) sample, at most ``max_samples`` rows, is grown
  by one ``applyInPandas`` call into flat node arrays. Splits pick a random
  non-constant feature and a uniform cut; depth is limited to
  ``ceil(log2(m))``. The generator is seeded from (seed, tree).
* Scoring: a group's forest has at most ``trees * (2 * max_samples - 1)``
  nodes. It is broadcast in slices of trees, each below a measured number of
  nodes, and rows add up their path lengths slice by slice in Arrow batches,
  so rows stay spread by key however many of them a group holds.
* Labels: the score is ``2^(-mean path / c(m))``; rows strictly above the
  group's interpolated ``1 - contamination`` percentile are outliers (-1).
  The percentile comes from a distributed sort, so a group's scores are never
  gathered in one task.
"""

from __future__ import annotations

import math
import sys
from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..session import materialize
from .stats import interpolated_percentile, sorted_with_positions

# Functions of this module run inside Python workers; ship them by value so
# executors need not have the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

EULER_GAMMA = 0.5772156649
# Nodes (over all groups) sent to every task at once.
SLICE_NODES = 1_000_000
# Cut tables (one row per group) with at most this many groups are broadcast
# to the scored rows; larger ones are joined by group key.
BROADCAST_GROUP_LIMIT = 1_000_000


def _grow_tree(X: np.ndarray, rng: np.random.Generator, depth_limit: int) -> dict:
    """Grow one isolation tree; nodes are numbered in creation order."""
    feature, threshold, left, right, depth, size = [], [], [], [], [], []

    def new_node(d: int, n: int) -> int:
        feature.append(-1)
        threshold.append(0.0)
        left.append(-1)
        right.append(-1)
        depth.append(d)
        size.append(n)
        return len(feature) - 1

    stack = [(np.arange(len(X)), 0, new_node(0, len(X)))]
    while stack:
        idx, d, node = stack.pop()
        if d >= depth_limit or len(idx) <= 1:
            continue
        sub = X[idx]
        lo, hi = sub.min(axis=0), sub.max(axis=0)
        usable = np.flatnonzero(hi > lo)
        if usable.size == 0:
            continue
        f = int(rng.choice(usable))
        cut = float(rng.uniform(lo[f], hi[f]))
        goes_left = sub[:, f] <= cut
        li, ri = idx[goes_left], idx[~goes_left]
        feature[node], threshold[node] = f, cut
        left[node] = new_node(d + 1, len(li))
        right[node] = new_node(d + 1, len(ri))
        stack.append((ri, d + 1, right[node]))
        stack.append((li, d + 1, left[node]))
    return {"feature": feature, "threshold": threshold, "left": left, "right": right,
            "depth": depth, "size": size}


def _tree_schema(df: DataFrame, by: Sequence[str]) -> T.StructType:
    fields = [df.schema[b] for b in by]
    return T.StructType(fields + [
        T.StructField("tree", T.IntegerType()),
        T.StructField("m", T.IntegerType()),
        T.StructField("feature", T.ArrayType(T.IntegerType())),
        T.StructField("threshold", T.ArrayType(T.DoubleType())),
        T.StructField("left", T.ArrayType(T.IntegerType())),
        T.StructField("right", T.ArrayType(T.IntegerType())),
        T.StructField("depth", T.ArrayType(T.IntegerType())),
        T.StructField("size", T.ArrayType(T.IntegerType())),
    ])


def fit_forest(df: DataFrame, key: str, features: Sequence[str], by: Sequence[str] = (),
               trees: int = 100, max_samples: int = 256, seed: int = 42) -> DataFrame:
    """One row per (group, tree) with the tree's node arrays."""
    by, features = list(by), list(features)
    rows = df.select(*by, key, *[F.coalesce(F.col(f).cast("double"), F.lit(0.0)).alias(f)
                                 for f in features])
    # Spread the keys over every core before the hundredfold expansion; the
    # sample depends only on key hashes, so the layout cannot change it.
    rows = rows.repartition(_parallelism(df), key)
    expanded = rows.select(*by, key, *features,
                           F.explode(F.sequence(F.lit(0), F.lit(trees - 1))).alias("tree"))
    expanded = expanded.withColumn("_h", F.xxhash64(F.lit(seed), F.col("tree"), F.col(key)))
    w = Window.partitionBy(*by, "tree").orderBy("_h", key)
    sample = expanded.withColumn("_r", F.row_number().over(w)).where(
        F.col("_r") <= max_samples).drop("_r", "_h")
    names = list(features)

    def grow(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values(key, kind="mergesort")
        X = pdf[names].to_numpy(dtype=float)
        m = len(X)
        tree = int(pdf["tree"].iloc[0])
        rng = np.random.default_rng([seed, tree])
        limit = int(math.ceil(math.log2(m))) if m > 1 else 0
        out = {b: [pdf[b].iloc[0]] for b in by}
        out.update({"tree": [tree], "m": [m]})
        out.update({k: [v] for k, v in _grow_tree(X, rng, limit).items()})
        return pd.DataFrame(out)

    # Growing is CPU work on a few hundred small groups: spread the groups
    # over every core (an explicit count, which adaptive execution keeps).
    sample = sample.repartition(_parallelism(df), *by, "tree")
    return sample.groupBy(*by, "tree").applyInPandas(grow, _tree_schema(rows, by))


def _parallelism(df: DataFrame) -> int:
    return max(2 * df.sparkSession.sparkContext.defaultParallelism, 2)


def _padded_forest(rows) -> tuple[int, dict]:
    """Group key -> (m, arrays of shape trees x nodes) for vectorised walks."""
    forests = {}
    for key, m, trees in rows:
        width = max(len(t["feature"]) for t in trees)

        def pad(name, fill, dtype, trees=trees, width=width):
            out = np.full((len(trees), width), fill, dtype=dtype)
            for i, t in enumerate(trees):
                out[i, :len(t[name])] = t[name]
            return out

        forests[key] = (m, {
            "feature": pad("feature", -1, np.int64),
            "threshold": pad("threshold", 0.0, np.float64),
            "left": pad("left", 0, np.int64),
            "right": pad("right", 0, np.int64),
            "depth": pad("depth", 0, np.float64),
            "size": pad("size", 0, np.float64),
        })
    return forests


def _c(n: np.ndarray) -> np.ndarray:
    n = np.asarray(n, dtype=float)
    out = np.zeros_like(n)
    big = n > 2
    out[big] = 2.0 * (np.log(n[big] - 1) + EULER_GAMMA) - 2.0 * (n[big] - 1) / n[big]
    out[n == 2] = 1.0
    return out


def _paths(X: np.ndarray, f: dict, max_depth: int) -> np.ndarray:
    """Path lengths of rows ``X``, summed over the trees of a padded forest."""
    n_rows, n_trees = X.shape[0], f["feature"].shape[0]
    tree_idx = np.broadcast_to(np.arange(n_trees), (n_rows, n_trees))
    node = np.zeros((n_rows, n_trees), dtype=np.int64)
    rows = np.broadcast_to(np.arange(n_rows)[:, None], (n_rows, n_trees))
    for _ in range(max_depth):
        feat = f["feature"][tree_idx, node]
        inner = feat >= 0
        value = X[rows, np.where(inner, feat, 0)]
        go_left = value <= f["threshold"][tree_idx, node]
        nxt = np.where(go_left, f["left"][tree_idx, node], f["right"][tree_idx, node])
        node = np.where(inner, nxt, node)
    return (f["depth"][tree_idx, node] + _c(f["size"][tree_idx, node])).sum(axis=1)


def _add_paths(df: DataFrame, forest_trees: DataFrame, by: list[str], features: list[str],
               max_depth: int) -> DataFrame:
    """``df`` with ``_path`` grown by the path lengths in ``forest_trees``, which are
    sent whole to every executor, and ``_c``, the length that scales them."""
    grouped = forest_trees.groupBy(*by).agg(
        F.first("m").alias("m"),
        F.sort_array(F.collect_list(
            F.struct("tree", "feature", "threshold", "left", "right", "depth", "size")))
        .alias("trees")).collect()
    rows = [(tuple(r[b] for b in by), r["m"], [t.asDict() for t in r["trees"]])
            for r in grouped]
    shared = df.sparkSession.sparkContext.broadcast(_padded_forest(rows))

    def add(batches):
        forests = shared.value
        for pdf in batches:
            X = pdf[features].astype(float).fillna(0.0).to_numpy()
            path, scale = pdf["_path"].to_numpy(copy=True), pdf["_c"].to_numpy(copy=True)
            keys = list(zip(*[pdf[b] for b in by]))
            groups = pd.Series(range(len(pdf))).groupby(pd.Series(keys, dtype=object))
            for key, idx in groups:
                if key in forests:
                    m, f = forests[key]
                    pos = idx.to_numpy()
                    path[pos] += _paths(X[pos], f, max_depth)
                    scale[pos] = _c(np.array([m]))[0]
            yield pdf.assign(_path=path, _c=scale)

    return df.mapInPandas(add, df.schema)


def isolation_forest(df: DataFrame, key: str, features: Sequence[str], by: Sequence[str] = (),
                     trees: int = 100, max_samples: int = 256, contamination: float = 0.05,
                     seed: int = 42) -> DataFrame:
    """``df`` with ``score`` and ``label`` (-1 outlier, 1 inlier) per row.

    NULL features count as 0. The forest is fitted on the same rows it
    scores, one forest per ``by`` group.
    """
    features = list(features)
    by = list(by)
    whole = not by
    if whole:
        # One forest for the whole table: a constant group key keeps every
        # step an ordinary keyed grouping.
        df = df.withColumn("_all", F.lit(0))
        by = ["_all"]
    # The rows are read by the fit and again by the scoring: write them once.
    df = materialize(df)
    forest_trees = materialize(fit_forest(df, key, features, by, trees, max_samples, seed))
    max_depth = int(math.ceil(math.log2(max_samples)))
    # The forest's size is measured before any of it is shipped to the executors.
    sizes = forest_trees.agg(F.sum(F.size("feature")).alias("nodes"),
                             F.count(F.lit(1)).alias("trees")).first()
    nodes, groups = sizes["nodes"] or 0, (sizes["trees"] or 0) // trees
    slices = min(trees, max(1, math.ceil(nodes / SLICE_NODES)))
    # Partition by row key, not group: a group may hold most of the rows.
    scored = df.repartition(_parallelism(df), key).withColumns(
        {"_path": F.lit(0.0), "_c": F.lit(0.0)})
    for i in range(slices):
        scored = _add_paths(scored, forest_trees.where(F.col("tree") % slices == i), by, features,
                            max_depth)
    scored = scored.withColumn("score", F.when(F.col("_c") > 0, F.pow(
        F.lit(2.0), -F.col("_path") / F.lit(float(trees)) / F.col("_c"))).otherwise(0.5)).drop(
        "_path", "_c")
    # Scores are sorted and written once: the cut and the labels both read them.
    scored = sorted_with_positions(scored, by, "score")
    cut = interpolated_percentile(scored, by, "score", 1.0 - contamination, positioned=True,
                                  max_groups=groups).select(*by, F.col("percentile").alias("_cut"))
    # One row per group, counted above: broadcast it, so a group holding most
    # of the keys is never gathered by a join on the group key.
    if groups <= BROADCAST_GROUP_LIMIT:
        cut = F.broadcast(cut)
    labelled = scored.join(cut, by, "left").withColumn(
        "label", F.when(F.col("score") > F.col("_cut"), F.lit(-1)).otherwise(F.lit(1)))
    labelled = labelled.drop("_cut", "_pos")
    return labelled.drop("_all") if whole else labelled
