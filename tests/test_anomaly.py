"""Isolation forest: planted outliers are found, labels follow the interpolated
percentile of the scores, labels do not depend on partitioning, and scores and
labels equal a brute-force walk of the same trees."""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
import pytest

from enrolytics.operators import anomaly
from enrolytics.operators.anomaly import isolation_forest


@pytest.fixture(scope="module")
def planted(spark):
    rng = np.random.default_rng(7)
    rows = [(f"p{i:04d}", float(rng.normal(100, 5)), float(rng.normal(0.5, 0.02)), "a")
            for i in range(990)]
    rows += [(f"x{i:02d}", float(5000 + 900 * i), 0.99 if i % 2 else 0.01, "a")
             for i in range(10)]
    # A second group, scored by its own forest, with a null feature row.
    rows += [(f"q{i:03d}", float(i % 7), 0.1, "b") for i in range(60)]
    rows += [("qnull", None, None, "b")]
    return spark.createDataFrame(rows, "pincode string, total double, ratio double, g string")


def test_planted_outliers_are_flagged(planted):
    out = isolation_forest(planted.where("g = 'a'"), "pincode", ["total", "ratio"]).toPandas()
    flagged = set(out.loc[out.label == -1, "pincode"])
    assert {f"x{i:02d}" for i in range(10)} <= flagged
    assert len(flagged) <= 50
    worst_inlier = out.loc[out.label == 1, "score"].max()
    assert out.loc[out.label == -1, "score"].min() > worst_inlier


def test_labels_do_not_depend_on_partitioning(planted):
    a = isolation_forest(planted, "pincode", ["total", "ratio"], by=["g"]).toPandas()
    b = isolation_forest(planted.repartition(7, "total").sortWithinPartitions("ratio"),
                         "pincode", ["total", "ratio"], by=["g"]).toPandas()
    a = a.sort_values("pincode").reset_index(drop=True)
    b = b.sort_values("pincode").reset_index(drop=True)
    assert (a.label.to_numpy() == b.label.to_numpy()).all()
    assert np.allclose(a.score.to_numpy(), b.score.to_numpy())


def test_groups_get_their_own_forest(planted):
    out = isolation_forest(planted, "pincode", ["total", "ratio"], by=["g"]).toPandas()
    for _, grp in out.groupby("g"):
        assert (grp.label == -1).sum() <= math.ceil(0.05 * len(grp))
        assert grp.score.between(0, 1).all()
    assert out.loc[out.pincode == "qnull", "score"].notna().all()


def _c(n: int) -> float:
    if n > 2:
        return 2.0 * (math.log(n - 1) + 0.5772156649) - 2.0 * (n - 1) / n
    return 1.0 if n == 2 else 0.0


def _brute_force_labels(rows, trees, contamination=0.05):
    """Walk every row down every fitted tree one node at a time, then cut at
    the interpolated percentile."""
    scores = {}
    for key, x in rows.items():
        paths = []
        for t in trees:
            node = 0
            while t["feature"][node] >= 0:
                f = t["feature"][node]
                node = t["left"][node] if x[f] <= t["threshold"][node] else t["right"][node]
            paths.append(t["depth"][node] + _c(t["size"][node]))
        scores[key] = 2.0 ** (-(sum(paths) / len(paths)) / _c(trees[0]["m"]))
    values = np.array(sorted(scores.values()))
    cut = np.percentile(values, 100 * (1 - contamination))
    return scores, {key: -1 if s > cut else 1 for key, s in scores.items()}


@pytest.mark.parametrize("slice_nodes", [anomaly.SLICE_NODES, 15_000])
def test_scores_and_labels_match_a_brute_force_walk(planted, monkeypatch, slice_nodes):
    # The lower number sends the forest to the executors in several slices.
    monkeypatch.setattr(anomaly, "SLICE_NODES", slice_nodes)
    out = isolation_forest(planted, "pincode", ["total", "ratio"], by=["g"]).toPandas()
    trees = anomaly.fit_forest(planted, "pincode", ["total", "ratio"], by=["g"]).toPandas()
    for g, grp in out.groupby("g"):
        feats = planted.where(f"g = '{g}'").toPandas()
        rows = {r.pincode: (0.0 if pd.isna(r.total) else r.total,
                            0.0 if pd.isna(r.ratio) else r.ratio) for r in feats.itertuples()}
        mine = [t._asdict() for t in trees[trees.g == g].itertuples()]
        scores, labels = _brute_force_labels(rows, mine)
        got = grp.set_index("pincode")
        assert np.allclose(got.score.to_numpy(), [scores[p] for p in got.index], rtol=1e-12)
        assert got.label.to_dict() == labels
