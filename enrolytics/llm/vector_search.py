"""Nearest neighbours by inner product, with early abandoning of candidates.

Vectors are dealt into lists around centroids. A query visits its nearest
lists, and within a list its distances grow over blocks of rotated dimensions.
After a rotation a partial distance tells the full one within known bounds, so
a candidate is dropped as soon as a test shows that it lies beyond the query's
reach: the distance within which a sample already holds enough neighbours. The
survivors are scored exactly on the original vectors. A query that finds too few
neighbours this way is compared with every vector.
"""

from __future__ import annotations

from dataclasses import dataclass, replace

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from .sampling import sample_by_hash
from .storage import write_once

# Centroids are fitted on at most this many vectors; every vector is indexed.
SAMPLE_VECTORS = 16_384
VECTORS_A_LIST = 8_192
MOST_LISTS = 4_096
# Queries visit as many lists as it takes to find this share of the true
# neighbours within the sample, tried with so many of its vectors.
TARGET_RECALL = 0.95
TRIED_VECTORS = 256
# Vectors of a list, and queries that visit it, in one group; more are split.
GROUP_ROWS = 8_192
# Queries that are compared with a group's vectors at once.
QUERIES_A_STEP = 128
COLUMNS_A_STEP = 16
# Width of the test that abandons a candidate, in standard deviations.
TEST_WIDTH = 2.1
# Distances are rounded differently in blocks than in one go.
ROUNDING = 1e-9


@dataclass(frozen=True)
class Index:
    """A rotation, rotated centroids and the longest vector's squared norm.

    Vectors get one more dimension that makes them all as long as the longest,
    which turns the largest inner product into the smallest distance. A query
    visits ``probes`` lists. ``sample`` holds rotated vectors with their ids.
    """

    rotation: np.ndarray
    centroids: np.ndarray
    longest: float
    sample: np.ndarray
    sample_ids: np.ndarray
    probes: int = 1

    def rotate(self, vectors: np.ndarray, as_query: bool = False) -> np.ndarray:
        rest = np.maximum(self.longest - np.einsum("ij,ij->i", vectors, vectors), 0)
        extra = np.zeros(len(vectors)) if as_query else np.sqrt(rest)
        return np.column_stack([vectors, extra]) @ self.rotation

    def nearest_lists(self, rotated: np.ndarray, n: int) -> np.ndarray:
        far = (self.centroids ** 2).sum(axis=1) - 2 * rotated @ self.centroids.T
        return np.argsort(far, axis=1, kind="stable")[:, :n]

    def reach(self, queries: np.ndarray, ids: np.ndarray, k: int) -> np.ndarray:
        """Squared distance within which the sample holds ``k`` vectors other
        than the query's own; infinite if it has fewer."""
        out = np.full(len(queries), np.inf)
        for begin in range(0, len(queries) if len(self.sample) >= k else 0, QUERIES_A_STEP):
            step = slice(begin, begin + QUERIES_A_STEP)
            far = _distances(queries[step], self.sample)
            far[ids[step, None] == self.sample_ids] = np.inf
            out[step] = np.partition(far, k - 1, axis=1)[:, k - 1]
        return out + ROUNDING * self.longest


def _distances(queries: np.ndarray, rows: np.ndarray) -> np.ndarray:
    """Squared distances of every query to every row."""
    return ((queries ** 2).sum(axis=1)[:, None] + (rows ** 2).sum(axis=1)
            - 2 * queries @ rows.T)


def _matrix(vectors: pd.Series) -> np.ndarray:
    return np.stack(vectors.to_list()).astype(np.float64)


def usable(vector: Column) -> Column:
    """Whether a vector takes part: not NULL, empty or zero, all components finite."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x)
                      & (F.abs(x) != float("inf")))
    return F.coalesce(finite & F.exists(vector, lambda x: x != 0), F.lit(False))


def _probes_needed(index: Index, originals: np.ndarray, k: int) -> int:
    """Lists to visit so that the sample's queries find their neighbours in it."""
    tried = originals[:TRIED_VECTORS]
    order = index.nearest_lists(index.rotate(tried, as_query=True), len(index.centroids))
    place = np.argsort(order, axis=1)
    home = index.nearest_lists(index.rotate(originals), 1)[:, 0]
    best = np.argsort(-(tried @ originals.T), axis=1)[:, 1:k + 1]
    if not best.size:
        return 1
    return int(np.quantile(np.take_along_axis(place, home[best], axis=1), TARGET_RECALL)) + 1


def fit_index(vectors: DataFrame, k: int = 20, seed: int = 7) -> Index | None:
    """Fit the index of ``vectors`` (vec_id, embedding) with the most common number
    of components, of equally common ones the largest; None for an empty table."""
    norm = F.aggregate("embedding", F.lit(0.0), lambda s, x: s + x.cast("double") ** 2)
    common = vectors.groupBy(F.size("embedding").alias("size")).agg(
        F.count("*").alias("n"), F.max(norm).alias("longest")).orderBy(
        F.desc("n"), F.desc("size")).first()
    if common is None:
        return None
    width, n, longest = common
    sample = sample_by_hash(vectors.where(F.size("embedding") == width).select("vec_id", "embedding"),
                            F.col("vec_id"), SAMPLE_VECTORS).toPandas()
    originals = _matrix(sample["embedding"])
    rng = np.random.default_rng(seed)
    size = originals.shape[1] + 1
    rotation = np.linalg.qr(rng.standard_normal((size, size)))[0]
    index = Index(rotation, np.zeros((1, size)), longest, np.empty((0, size)),
                  sample["vec_id"].to_numpy())
    points = index.rotate(originals)
    lists = int(min(MOST_LISTS, max(1, n // VECTORS_A_LIST), len(points)))
    centroids = points[rng.choice(len(points), lists, replace=False)]
    for _ in range(8):
        nearest = replace(index, centroids=centroids).nearest_lists(points, 1)[:, 0]
        members = np.bincount(nearest, minlength=lists)
        sums = np.zeros_like(centroids)
        np.add.at(sums, nearest, points)
        centroids = np.where(members[:, None] > 0, sums / np.maximum(members, 1)[:, None],
                             centroids)
    index = replace(index, centroids=centroids, sample=points)
    return replace(index, probes=_probes_needed(index, originals, k))


def scan(queries: np.ndarray, reach: np.ndarray, rows: np.ndarray) -> np.ndarray:
    """Which rows may lie within each query's ``reach``, as a boolean matrix.

    Distances grow over blocks of columns. A candidate is abandoned once its
    partial distance, scaled to all columns, is beyond the reach by more than
    the test allows, and a row that all queries abandoned is read no further.
    """
    size = rows.shape[1]
    alive = np.arange(len(rows))
    part = np.zeros((len(queries), len(rows)))
    for begin in range(0, size, COLUMNS_A_STEP):
        step = slice(begin, begin + COLUMNS_A_STEP)
        part += _distances(queries[:, step], rows[alive, step])
        seen = min(begin + COLUMNS_A_STEP, size)
        width = (1 + TEST_WIDTH / np.sqrt(seen)) ** 2 if seen < size else 1.0
        part[part > (reach * width * seen / size)[:, None]] = np.inf
        needed = np.isfinite(part).any(axis=0)
        if not needed.all():
            alive, part = alive[needed], part[:, needed]
    within = np.zeros((len(queries), len(rows)), dtype=bool)
    within[:, alive] = np.isfinite(part)
    return within


def _groups(counts: DataFrame, lists: int) -> Column:
    """Per list, the groups that its ``n`` rows are split into."""
    split = {row["list"]: -(-row["n"] // GROUP_ROWS) for row in counts.collect()}
    return F.get(F.array(*[F.lit(split.get(i, 0)) for i in range(lists)]), F.col("list"))


def _search(index: Index, placed: DataFrame, queries: DataFrame, k: int) -> DataFrame:
    """The ``k`` best rows of ``placed`` for every query (query_id, query, reach,
    visited) within its reach in the lists it visits."""
    asked = queries.select("query_id", "query", "reach", F.explode("visited").alias("list"))
    # Long lists, such as those of one vector that many rows repeat, are split,
    # and so are the queries that visit a list; every part meets every other.
    lists = len(index.centroids)
    row_groups = _groups(placed.groupBy("list").agg(F.count("*").alias("n")), lists)
    query_groups = _groups(asked.groupBy("list").agg(F.count("*").alias("n")), lists)
    part = lambda key, groups: F.pmod(F.xxhash64(key), groups).cast("int")
    every = lambda groups: F.explode(F.sequence(F.lit(0), groups - 1))
    stored = placed.where(query_groups > 0).select(
        "list", "vec_id", "embedding", part("vec_id", row_groups).alias("row_part"),
        every(query_groups).alias("query_part"))
    asked = asked.where(row_groups > 0).select(
        "list", "query_id", "query", "reach", every(row_groups).alias("row_part"),
        part("query_id", query_groups).alias("query_part"))

    # The sample has done its work; tasks need not receive it.
    light = replace(index, sample=index.sample[:0], sample_ids=index.sample_ids[:0])

    def search(queries: pd.DataFrame, block: pd.DataFrame) -> pd.DataFrame:
        asked_by, neighbours, values = [np.empty(0, "i8")], [np.empty(0, "i8")], [np.empty(0)]
        if len(queries) and len(block):
            ids, original = block["vec_id"].to_numpy(), _matrix(block["embedding"])
            rotated = light.rotate(original)
            for begin in range(0, len(queries), QUERIES_A_STEP):
                some = queries.iloc[begin:begin + QUERIES_A_STEP]
                asks = _matrix(some["query"])
                within = scan(light.rotate(asks, as_query=True), some["reach"].to_numpy(), rotated)
                within &= some["query_id"].to_numpy()[:, None] != ids
                for query_id, query, near in zip(some["query_id"], asks, within):
                    at = np.flatnonzero(near)
                    scores = (original[at] * query).sum(axis=1)
                    best = np.lexsort((ids[at], -scores))[:k]
                    asked_by.append(np.full(len(best), query_id))
                    neighbours.append(ids[at][best])
                    values.append(scores[best])
        return pd.DataFrame({"query_id": np.concatenate(asked_by),
                             "vec_id": np.concatenate(neighbours), "score": np.concatenate(values)})

    keys = ["list", "row_part", "query_part"]
    found = asked.groupBy(*keys).cogroup(stored.groupBy(*keys)).applyInPandas(
        search, "query_id long, vec_id long, score double")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select(
        "query_id", "rank", "vec_id", "score")


def nearest(vectors: DataFrame, is_query: Column, k: int = 20) -> DataFrame:
    """The ``k`` nearest rows of every query row, by inner product.

    ``vectors`` has vec_id and embedding. Gives query_id, rank from 1, vec_id
    and score (the inner product in double precision), ties to the smaller
    vec_id; a row is never its own neighbour. Rows whose vector is not usable
    (see :func:`usable`), or has another length than the most common one, take no
    part; of query rows with the same id, the one with the smallest vector asks; an
    empty table gives an empty result. Other columns are not looked at.
    """
    spark = vectors.sparkSession
    rows = vectors.where(usable(F.col("embedding"))).select(
        "vec_id", "embedding", F.coalesce(is_query, F.lit(False)).alias("is_query"))
    index = fit_index(rows, k)
    if index is None:
        return spark.createDataFrame([], "query_id long, rank int, vec_id long, score double")
    rows = rows.where(F.size("embedding") == index.centroids.shape[1] - 1)

    @F.pandas_udf("struct<list int, visited array<int>, reach double>")
    def place(ids: pd.Series, embeddings: pd.Series, queries: pd.Series) -> pd.DataFrame:
        matrix, asks = _matrix(embeddings), np.flatnonzero(queries)
        out = pd.DataFrame({"list": index.nearest_lists(index.rotate(matrix), 1)[:, 0],
                            "visited": None, "reach": np.nan})
        if len(asks):
            rotated = index.rotate(matrix[asks], as_query=True)
            visited = np.full(len(out), None, dtype=object)
            visited[asks] = [*index.nearest_lists(rotated, index.probes)]
            out["visited"] = visited
            out.loc[asks, "reach"] = index.reach(rotated, ids.to_numpy()[asks], k)
        return out

    placed = write_once(rows.withColumn("place", place("vec_id", "embedding", "is_query"))
                        .select("vec_id", "embedding", "is_query", "place.*"), "placed")
    asking = placed.where("is_query").groupBy(F.col("vec_id").alias("query_id")).agg(
        F.min(F.struct("embedding", "visited", "reach")).alias("q"))
    queries = asking.select("query_id", F.col("q.embedding").alias("query"), "q.reach", "q.visited")
    best = write_once(_search(index, placed, queries, k), "nearest")
    # The reach counts neighbours of all lists, so the visited ones may hold fewer.
    full = best.where(F.col("rank") == k).select("query_id")
    short = write_once(queries.join(full, "query_id", "left_anti"), "short")
    if short.isEmpty():
        return best
    everywhere = F.sequence(F.lit(0), F.lit(len(index.centroids) - 1))
    again = _search(index, placed, short.withColumn("visited", everywhere).withColumn(
        "reach", F.lit(float("inf"))), k)
    return best.join(full, "query_id", "left_semi").select(*best.columns).unionByName(again)
