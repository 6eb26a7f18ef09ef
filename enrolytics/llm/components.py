"""Connected components of a graph held in a DataFrame."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .storage import write_once


def _star(edges: DataFrame, larger: bool) -> DataFrame:
    """One star step: every node hands the smallest id around it to its larger
    neighbours, or to its smaller ones and itself."""
    around = edges if not larger else edges.unionByName(
        edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
    least = around.groupBy("a").agg(F.least(F.min("b"), F.first("a")).alias("least"))
    linked = around.join(least, "a")
    if larger:
        return linked.where("b > a").select(F.col("b").alias("a"), F.col("least").alias("b"))
    return linked.where("b > least").select(F.col("b").alias("a"), F.col("least").alias("b")) \
        .unionByName(least.select("a", F.col("least").alias("b")))


def connected_components(edges: DataFrame) -> DataFrame:
    """``id`` and ``component``, the smallest id reachable, of every node with
    an edge to another.

    ``edges`` has columns ``a`` and ``b``. Nodes hook to the smallest id they
    see, alternately over larger and smaller neighbours, until every node
    points straight at it; the rounds grow with the logarithm of the longest
    path. No node's neighbours are ever gathered in one row.
    """
    ordered = edges.where("a != b").select(F.greatest("a", "b").alias("a"),
                                           F.least("a", "b").alias("b")).distinct()
    current, before = write_once(ordered, "edges"), None
    while True:
        state = current.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before:
            break
        before = state
        stepped = _star(_star(current, larger=True), larger=False)
        current = write_once(stepped.where("a != b").distinct(), "edges")
    nodes = current.select(F.col("a").alias("id"), F.col("b").alias("component"))
    return nodes.unionByName(current.select(F.col("b").alias("id"), F.col("b").alias("component"))
                             .distinct())
