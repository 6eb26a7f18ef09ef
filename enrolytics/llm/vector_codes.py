"""Vectors compressed to a few bytes by product quantisation, in whole numbers.

A vector is cut into parts, and each part becomes the number of its nearest
entry in a codebook for that position. Lloyd's algorithm fits the codebooks in
exact integer arithmetic, so results do not depend on how rows are distributed.

Each task keeps two trees of bounding boxes, over its parts and over the
entries. Distances between boxes rule out entries for a whole node at once; a
node with one entry left adds its cached sum, and only the parts in leaves
that stay uncertain are compared with the remaining entries.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .storage import write_once

# Components beyond this would overflow a squared distance.
LARGEST = 2 ** 24
PARTS_IN_LEAF, ENTRIES_IN_LEAF = 48, 4


class BoxTree:
    """Rows of an integer matrix in nested boxes, with every node's sum.

    Node ``i`` holds ``order[start[i]:end[i]]``; ``child[i]`` is the first of its
    two children, or -1 for a leaf.
    """

    def __init__(self, rows: np.ndarray, leaf: int):
        self.order = np.arange(len(rows))
        self.start, self.end, self.child = [0], [len(rows)], []
        low, high, total = [], [], []
        node = 0
        while node < len(self.start):
            start, end = self.start[node], self.end[node]
            inside = rows[self.order[start:end]]
            low.append(inside.min(axis=0))
            high.append(inside.max(axis=0))
            total.append(inside.sum(axis=0))
            width = high[-1] - low[-1]
            if end - start <= leaf or not width.any():
                self.child.append(-1)
            else:
                half = (end - start) // 2
                by_side = np.argpartition(inside[:, width.argmax()], half)
                self.order[start:end] = self.order[start:end][by_side]
                self.child.append(len(self.start))
                self.start += [start, start + half]
                self.end += [start + half, end]
            node += 1
        self.low, self.high, self.total = np.array(low), np.array(high), np.array(total)

    def rows_of(self, nodes: list[int]) -> np.ndarray:
        return np.sort(np.concatenate([self.order[self.start[n]:self.end[n]] for n in nodes]))

    def opened(self, nodes: list[int]) -> list[int]:
        """The nodes' children, and those that have none."""
        return [c for n in nodes
                for c in ((n,) if self.child[n] < 0 else (self.child[n], self.child[n] + 1))]


def assign(parts: np.ndarray, entries: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Each part's nearest entry (ties to the lower number), and the count and
    sum of every entry's parts."""
    nearest = np.empty(len(parts), dtype=np.int64)
    counts, sums = np.zeros(len(entries), dtype=np.int64), np.zeros_like(entries)
    near, far = BoxTree(parts, PARTS_IN_LEAF), BoxTree(entries, ENTRIES_IN_LEAF)
    norms = (entries ** 2).sum(axis=1)
    open_leaves = []
    stack = [(0, [0])]
    while stack:
        node, candidates = stack.pop()
        candidates = far.opened(candidates)
        below, above = far.low[candidates] - near.high[node], near.low[node] - far.high[candidates]
        least = (np.maximum(np.maximum(below, above), 0) ** 2).sum(axis=1)
        most = (np.minimum(below, above) ** 2).sum(axis=1)
        candidates = [c for c, d in zip(candidates, least <= most.min()) if d]
        mine = near.order[near.start[node]:near.end[node]]
        left = far.rows_of(candidates)
        if len(left) == 1:
            nearest[mine] = left[0]
            counts[left[0]] += len(mine)
            sums[left[0]] += near.total[node]
        elif near.child[node] >= 0:
            stack += [(near.child[node], candidates), (near.child[node] + 1, candidates)]
        else:
            nearest[mine] = left[(norms[left] - 2 * parts[mine] @ entries[left].T).argmin(axis=1)]
            open_leaves.append(mine)
    if open_leaves:
        rows = np.concatenate(open_leaves)
        counts += np.bincount(nearest[rows], minlength=len(entries))
        np.add.at(sums, nearest[rows], parts[rows])
    return nearest, counts, sums


def whole_number_vectors(vectors: DataFrame, parts: int, scale: int) -> DataFrame:
    """``vec_id``, ``label`` and ``vector``, each component ``floor(scale * x)``.

    Left out are vectors that are NULL, empty or hold a NULL or non-finite
    component, and those whose length is no multiple of ``parts`` or differs
    from that of the smallest id among the others. A component of ``LARGEST`` or
    more after scaling ends the job with an error.
    """
    finite = lambda x: x.isNotNull() & (F.abs(x) < float("inf")) & ~F.isnan(x)
    x = F.col("embedding")
    usable = vectors.where(x.isNotNull() & (F.size(x) > 0) & (F.size(x) % parts == 0)
                           & F.forall(x, finite))

    def whole(component):
        scaled = F.floor(component.cast("double") * scale)
        return F.when(F.abs(scaled) < LARGEST, scaled.cast("int")).otherwise(
            F.raise_error(F.lit("vector component too large")).cast("int"))

    first = usable.orderBy(F.asc_nulls_last("vec_id"), F.size(x)).select(F.size(x)).first()
    return write_once(usable.where(F.size(x) == (first[0] if first else 0)).select(
        "vec_id", "label", F.transform(x, whole).alias("vector")), "whole_vectors")


def fit_codebooks(vectors: DataFrame, parts: int = 4, entries: int = 256,
                  rounds: int = 4) -> np.ndarray:
    """Codebooks of shape (parts, entries, components), from
    :func:`whole_number_vectors`.

    They start as the parts of the smallest ids. Each round, an entry becomes
    the mean of its parts, rounded down; one without parts stays. Only sums for
    each entry reach the driver.
    """
    first = vectors.orderBy(F.asc_nulls_last("vec_id"), "vector").limit(entries).collect()
    if not first:
        return np.zeros((parts, 0, 0), dtype=np.int64)
    books = np.array([r["vector"] for r in first], dtype=np.int64)
    books = books.reshape(len(first), parts, -1).transpose(1, 0, 2)
    names = [f"c{i}" for i in range(books.shape[2])]

    for _ in range(rounds):
        def total(batches: Iterator[pd.DataFrame], books: np.ndarray = books
                  ) -> Iterator[pd.DataFrame]:
            counts, sums = np.zeros(books.shape[:2], dtype=np.int64), np.zeros_like(books)
            for batch in batches:
                rows = _matrix(batch["vector"], parts)
                for p in range(parts if len(rows) else 0):
                    _, n, s = assign(rows[:, p], books[p])
                    counts[p] += n
                    sums[p] += s
            used = np.argwhere(counts)
            yield pd.DataFrame(np.column_stack([used, counts[tuple(used.T)], sums[tuple(used.T)]]),
                               columns=["part", "entry", "n", *names])

        found = vectors.select("vector").mapInPandas(
            total, ", ".join(f"{c} long" for c in ("part", "entry", "n", *names)))
        books = books.copy()
        for r in found.groupBy("part", "entry").agg(*(F.sum(c) for c in ("n", *names))).collect():
            books[r[0], r[1]] = np.array(r[3:], dtype=np.int64) // r[2]
    return books


def _matrix(vectors: pd.Series, parts: int) -> np.ndarray:
    rows = np.array(vectors.tolist(), dtype=np.int64)
    return rows.reshape(len(rows), parts, -1) if len(rows) else rows


def encode(vectors: DataFrame, books: np.ndarray) -> DataFrame:
    """``vec_id`` and ``label`` with ``codes``, the nearest entry of each part, and
    ``error``, the squared distances to them in all."""
    parts = len(books)

    @F.pandas_udf("codes array<int>, error long")
    def code(vectors: pd.Series) -> pd.DataFrame:
        rows = _matrix(vectors, parts)
        codes = np.column_stack([assign(rows[:, p], books[p])[0] for p in range(parts)])
        error = ((rows - books[np.arange(parts), codes]) ** 2).sum(axis=(1, 2))
        return pd.DataFrame({"codes": codes.astype(np.int32).tolist(), "error": error})

    return vectors.select("vec_id", "label", code("vector").alias("c")).select(
        "vec_id", "label", "c.*")


def decode(codes: list[int], books: np.ndarray, scale: int = 1024) -> np.ndarray:
    """The vector that ``codes`` stand for."""
    return np.concatenate([book[c] for book, c in zip(books, codes)]) / scale


def compress(vectors: DataFrame, parts: int = 4, entries: int = 256, rounds: int = 4,
             scale: int = 1024) -> tuple[DataFrame, np.ndarray]:
    """The codes of all usable vectors, and the codebooks.

    ``vectors`` has ``vec_id``, ``embedding`` and ``label``; other columns are not
    used. See :func:`whole_number_vectors` for what is left out. Repeated rows
    are coded each on its own. With fewer vectors than ``entries`` the codebooks
    are as short; an empty table gives an empty result.
    """
    whole = whole_number_vectors(vectors, parts, scale)
    books = fit_codebooks(whole, parts, entries, rounds)
    return write_once(encode(whole, books), "codes"), books


def codes_with_label_errors(coded: DataFrame, books: np.ndarray) -> DataFrame:
    """Codes in hexadecimal, with the error summed over each label (NULL is one)
    and a digest of the codebooks."""
    totals = coded.groupBy(F.col("label").alias("of")).agg(F.sum("error").alias("label_error"))
    digest = hashlib.sha256(",".join(map(str, books.ravel().tolist())).encode()).hexdigest()
    digits = F.transform("codes", lambda c: F.lower(F.lpad(F.hex(c), 2, "0")))
    return coded.join(totals, F.col("label").eqNullSafe(F.col("of"))).select(
        "vec_id", F.array_join(digits, "").alias("code"), "error", "label_error",
        F.lit(digest).alias("codebooks_sha256"))
