"""Anomalous pincodes: an isolation forest per feed on (volume, risk ratio).

The features are the per-pincode risk tables of :mod:`.risk`. One forest is
grown per feed (the feed name is the group key), so the three feeds are
fitted and scored by one set of Spark jobs.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..operators.anomaly import isolation_forest
from ..operators.ranking import asc, desc

FOREST_TREES = 100
FOREST_SAMPLES = 256
CONTAMINATION = 0.05
SEED = 42


def labelled_pincodes(risk_by_feed: dict[str, DataFrame]) -> DataFrame:
    """(feed, pincode, total, ratio, reason, score, label) for every pincode."""
    risk = reduce(lambda a, b: a.unionByName(b), [
        df.withColumn("feed", F.lit(name)) for name, df in risk_by_feed.items()])
    return isolation_forest(risk, "pincode", ["total", "ratio"], by=["feed"],
                            trees=FOREST_TREES, max_samples=FOREST_SAMPLES,
                            contamination=CONTAMINATION, seed=SEED)


def pincode_outlier_labels(risk_by_feed: dict[str, DataFrame]) -> DataFrame:
    labelled = labelled_pincodes(risk_by_feed)
    return labelled.select("feed", "pincode", "total", "ratio", "score",
                           F.col("label").cast("int"))


def pincode_anomalies(risk_by_feed: dict[str, DataFrame], k: int = 10) -> DataFrame:
    """Per feed, the ``k`` outliers with the highest volume."""
    outliers = labelled_pincodes(risk_by_feed).where(F.col("label") == -1)
    w = Window.partitionBy("feed").orderBy(desc("total"), asc("pincode"))
    ranked = outliers.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k)
    return ranked.select("feed", F.col("rank").cast("int"), "pincode", "total", "ratio",
                         "reason")
