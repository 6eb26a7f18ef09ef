"""Near-duplicate documents by the similarity of their word shingles.

Every document gets a signature of b-bit minhashes, cut into chunks. Signatures
that differ in fewer than twice as many positions as there are chunks differ in
at most one position of some chunk, by the pigeonhole principle. Filing every
signature under each chunk with one position left out therefore brings all such
pairs together. Documents that meet, directly or over others, form a cluster, and
inside a cluster links are confirmed on the full shingle sets.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from math import comb

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .components import connected_components
from .storage import write_once

# Longer chunks bring fewer unlike documents together but need more positions.
LONGEST_CHUNK = 5
MOST_POSITIONS = 128
# Odds that the signatures of a pair of exactly the wanted similarity differ in
# more positions than are accepted.
MISSED = 1e-6

# Shingles of the documents that one task compares; larger clusters are split.
TASK_SHINGLES = 4_000_000

# Hashing a block takes some fifty times its size in memory.
BLOCK_BYTES = 1 << 18
LOWER = bytes(b + 32 if 65 <= b <= 90 else b for b in range(256))
_random = np.random.default_rng(20_011)
BYTE_VALUES = _random.integers(1, 2**63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
BASE = int(_random.integers(1, 2**62)) * 8 + 5
POSITIONS = _random.integers(1, 2**63, (2, 1024), dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_powers: list[np.ndarray] = []


def _mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values one to one."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _powers_to(n: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of BASE and of its inverse modulo 2**64."""
    if not _powers or len(_powers[0]) < n:
        size = max(n, 2 * BLOCK_BYTES)
        _powers[:] = [np.cumprod(np.r_[np.uint64(1), np.full(size - 1, b, dtype=np.uint64)])
                      for b in (BASE, pow(BASE, -1, 2**64))]
    return _powers[0][:n], _powers[1][:n]


def _word_hashes(raw: bytes) -> tuple[np.ndarray, np.ndarray]:
    """Start and hash of every word of lower-cased UTF-8 text."""
    data = np.frombuffer(raw, dtype=np.uint8)
    inside = np.r_[False, (data != 32) & ((data < 9) | (data > 13)), False]
    edges = np.flatnonzero(inside[1:] != inside[:-1])
    starts, ends = edges[::2], edges[1::2]
    up, down = _powers_to(len(data) + 1)
    sums = np.r_[np.uint64(0), np.cumsum(BYTE_VALUES[data] * up[:len(data)])]
    return starts, _mix((sums[ends] - sums[starts]) * down[starts])


def _blocks(texts: Iterable[str]) -> Iterator[list[bytes]]:
    """Lower-cased UTF-8 of the texts, about ``BLOCK_BYTES`` at a time."""
    block, size = [], 0
    for text in texts:
        raw = text.encode("utf-8", "surrogatepass").translate(LOWER)
        if block and size + len(raw) > BLOCK_BYTES:
            yield block
            block, size = [], 0
        block.append(raw)
        size += len(raw) + 1
    if block:
        yield block


def shingle_sets(texts: Iterable[str], words: int) -> Iterator[np.ndarray]:
    """Sorted distinct 64-bit hashes of each text's shingles of ``words`` words.

    A text with fewer words is one shingle; one without words has none. Only one
    block of texts is held in encoded form, however many texts there are.
    """
    for raw in _blocks(texts):
        starts, hashes = _word_hashes(b" ".join(raw))
        limits = np.cumsum([0] + [len(r) + 1 for r in raw])
        firsts = np.searchsorted(starts, limits)
        weighted = np.zeros(max(len(hashes) - words + 1, 0), dtype=np.uint64)
        for k in range(words):
            weighted += hashes[k:k + len(weighted)] * POSITIONS[0, k]
        shingles = _mix(weighted)
        for a, b in zip(firsts, firsts[1:]):
            if b - a >= words:
                yield np.unique(shingles[a:b - words + 1])
            elif b > a:
                yield _mix((hashes[a:b] * POSITIONS[0, :b - a]).sum(keepdims=True))
            else:
                yield np.empty(0, dtype=np.uint64)


def most_errors(similarity: float, size: int) -> int:
    """Signature positions in which such a pair may differ, but for ``MISSED``."""
    tail = 1.0
    for errors in range(size + 1):
        tail -= comb(size, errors) * (1 - similarity)**errors * similarity**(size - errors)
        if tail < MISSED:
            return errors
    return size


def chunk_layout(similarity: float) -> tuple[int, int]:
    """Length and number of chunks with which every pair within the accepted
    distance shares one: the longest that fit, and the fewest of them."""
    for length in range(LONGEST_CHUNK, 1, -1):
        for chunks in range(1, MOST_POSITIONS // length + 1):
            if most_errors(similarity, length * chunks) < 2 * chunks:
                return length, chunks
    raise ValueError(f"a similarity of {similarity} is too low to find all pairs")


def signature(shingles: np.ndarray, size: int) -> np.ndarray:
    """16 bits of the minimum of the shingles under each of ``size`` hashes."""
    least = np.full(size, 2**64 - 1, dtype=np.uint64)
    for begin in range(0, len(shingles), 4096):
        part = shingles[begin:begin + 4096, None] * POSITIONS[1, :size]
        least = np.minimum(least, (part ^ (part >> np.uint64(32))).min(axis=0))
    return (_mix(least) & np.uint64(0xFFFF)).astype(np.uint16)


def signatures(docs: DataFrame, words: int, size: int) -> DataFrame:
    """Per document its number of shingles, a 128-bit key that equal shingle
    sets share, and its signature."""

    fields = {"n_shingles": pa.int64(), "high": pa.int64(), "low": pa.int64(),
              "signature": pa.binary()}

    @F.arrow_udf("struct<n_shingles long, high long, low long, signature binary>")
    def sign(texts: pa.Array) -> pa.Array:
        rows = []
        for s in shingle_sets((t.as_py() for t in texts), words):
            rows.append((len(s), int(_mix(s).sum().view(np.int64)),
                         int(_mix(s ^ POSITIONS[0, 0]).sum().view(np.int64)),
                         signature(s, size).tobytes()))
        return pa.array(rows, pa.struct(fields))

    return docs.select("doc_id", sign(F.coalesce("text", F.lit(""))).alias("s")).select(
        "doc_id", "s.*")


def candidate_edges(signed: DataFrame, length: int, chunks: int) -> DataFrame:
    """Documents that share a chunk with one position left out, each linked to
    the smallest ``id`` filed there. ``signed`` has id and signature."""
    size = length * chunks

    @F.pandas_udf("array<long>")
    def keys(stored: pd.Series) -> pd.Series:
        matrix = np.frombuffer(b"".join(stored), dtype=np.uint16).reshape(len(stored), size)
        salted = _mix(matrix.astype(np.uint64) + (np.arange(size, dtype=np.uint64) << np.uint64(16)))
        parts = salted.reshape(len(stored), chunks, length)
        without = parts.sum(axis=2, keepdims=True, dtype=np.uint64) - parts
        left_out = np.arange(size, dtype=np.uint64).reshape(1, chunks, length)
        return pd.Series(list(_mix(without + left_out).reshape(len(stored), size).view(np.int64)))

    written = write_once(signed.select("id", F.explode(keys("signature")).alias("key")), "filed")
    # Most keys are filed once, so collapsing them before the shuffle would only fill
    # memory. The minimum and the join share one shuffle of the written rows.
    filed = written.where("id is not null and key is not null").repartition("key")
    shared = filed.groupBy("key").agg(F.min("id").alias("first"), F.max("id").alias("last")).where(
        "first < last").select("key", "first")
    return filed.join(shared, "key").where("first < id").select(
        F.col("first").alias("a"), F.col("id").alias("b")).distinct()


def link_cluster(ids: np.ndarray, sets: list[np.ndarray], marks: np.ndarray, percent: int,
                 errors: int) -> list[tuple[int, int]]:
    """Links that connect what is connected in a cluster.

    From each document reached, all those not reached yet are compared at once:
    first the signatures, then the full sets of the ones within ``errors``.
    A group of copies is reached in a step or two.
    """
    links = []
    sizes = np.array([len(s) for s in sets])
    waiting = np.arange(len(ids))
    while len(waiting) > 1:
        queue, waiting = [waiting[0]], waiting[1:]
        while queue and len(waiting):
            at = queue.pop()
            near = waiting[(marks[waiting] != marks[at]).sum(axis=1) <= errors]
            if not len(near):
                continue
            joined = np.concatenate([sets[i] for i in near])
            place = np.minimum(np.searchsorted(sets[at], joined), len(sets[at]) - 1)
            starts = np.r_[0, np.cumsum(sizes[near])[:-1]]
            shared = np.add.reduceat((sets[at][place] == joined).astype(np.int64), starts)
            found = near[100 * shared >= percent * (sizes[near] + sizes[at] - shared)]
            links += [(int(ids[at]), int(ids[i])) for i in found]
            queue += list(found)
            waiting = np.setdiff1d(waiting, found, assume_unique=True)
    return links


def confirmed_links(members: DataFrame, words: int, percent: int, size: int) -> DataFrame:
    """Links ``a``, ``b`` among members (task, cluster, id, signature, text)."""
    errors = most_errors(percent / 100, size)

    def link(task: pd.DataFrame) -> pd.DataFrame:
        links = []
        for _, cluster in task.groupby("cluster", sort=False):
            marks = np.frombuffer(b"".join(cluster["signature"]), dtype=np.uint16)
            links += link_cluster(cluster["id"].to_numpy(),
                                  list(shingle_sets(cluster["text"].to_list(), words)),
                                  marks.reshape(len(cluster), size), percent, errors)
        return pd.DataFrame(links, columns=["a", "b"], dtype="int64")

    return members.groupBy("task").applyInPandas(link, "a long, b long")


def _links_of_large(large: DataFrame, words: int, percent: int, size: int,
                    task_shingles: int) -> DataFrame:
    """Links within clusters too large for one task, over two rounds of blocks.

    First every block of a cluster is linked together with the cluster's first
    document, which joins most copies. What then lies outside the cluster's
    largest component is compared with every block, in slices, so that every
    pair of two components meets in some task.
    """
    blocks = F.ceil(F.col("cluster_shingles") / task_shingles).cast("int")
    dealt = write_once(large.withColumn("blocks", blocks).withColumn(
        "block", F.pmod(F.xxhash64("id"), F.col("blocks")).cast("int")), "large")
    everywhere = F.sequence(F.lit(0), F.col("blocks") - 1)
    task = lambda *parts: F.xxhash64("cluster", *parts)
    leads = dealt.where("id = cluster").withColumn("block", F.explode(everywhere))
    first = write_once(confirmed_links(
        dealt.where("id != cluster").unionByName(leads).withColumn("task", task("block")),
        words, percent, size), "links")
    joined = dealt.join(connected_components(first), "id", "left").withColumn(
        "component", F.coalesce("component", "id"))
    main = joined.groupBy("cluster", "component").agg(F.count("*").alias("n")).groupBy(
        "cluster").agg(F.max_by("component", F.struct("n", "component")).alias("main"))
    strays = write_once(joined.join(main, "cluster").where("component != main")
                        .drop("component", "main"), "strays")
    slices = strays.groupBy("cluster").agg(
        F.ceil(F.sum("n_shingles") / task_shingles).cast("int").alias("slices"))
    every_slice = F.sequence(F.lit(0), F.col("slices") - 1)
    rows = dealt.join(slices, "cluster").withColumn("slice", F.explode(every_slice))
    spread = strays.join(slices, "cluster").withColumn(
        "slice", F.pmod(F.xxhash64("id", F.lit(1)), F.col("slices")).cast("int")).withColumn(
        "block", F.explode(everywhere))
    meeting = rows.unionByName(spread).withColumn("task", task("block", "slice"))
    second = confirmed_links(meeting.dropDuplicates(["task", "id"]), words, percent, size)
    return first.unionByName(second)


def near_duplicates(docs: DataFrame, words: int = 5, percent: int = 80,
                    task_shingles: int = TASK_SHINGLES) -> DataFrame:
    """``doc_id``, n_shingles, component_id and kept of every document.

    Two documents are linked when the intersection of their shingle sets is at
    least ``percent`` % of the union. ``component_id`` is the smallest doc_id
    reachable over links, and the document with that id is the one kept.
    Words are runs between ASCII white space, with A-Z lower-cased. A text
    without words, and NULL, is linked with nothing; so is a row without a
    doc_id, which has no component and is kept. An id stands for one text:
    repeated rows count as one document. An empty table gives an empty result,
    and other columns of ``docs`` are not looked at.
    """
    length, chunks = chunk_layout(percent / 100)
    size = length * chunks
    signed = write_once(signatures(docs, words, size), "signatures")
    comparable = signed.where("n_shingles > 0 and doc_id is not null")
    # Equal sets are one class, compared once under its smallest id.
    classes = write_once(comparable.groupBy("high", "low", "n_shingles").agg(
        F.min("doc_id").alias("id"), F.first("signature").alias("signature")), "classes")
    clusters = connected_components(candidate_edges(classes, length, chunks)).withColumnRenamed(
        "component", "cluster")
    members = write_once(clusters.join(classes.select("id", "n_shingles", "signature"), "id"),
                         "members")
    totals = members.groupBy("cluster").agg(F.sum("n_shingles").alias("cluster_shingles"))
    everything, largest = totals.agg(F.coalesce(F.sum("cluster_shingles"), F.lit(0)),
                                     F.coalesce(F.max("cluster_shingles"), F.lit(0))).first()
    texts = docs.select(F.col("doc_id").alias("id"), "text").where("text is not null")
    with_text = members.join(totals, "cluster").join(texts, "id").dropDuplicates(["id"])
    tasks = max(1, -(-4 * everything // task_shingles))
    small = with_text.where(F.col("cluster_shingles") <= task_shingles).withColumn(
        "task", F.pmod(F.xxhash64("cluster"), F.lit(tasks)))
    links = confirmed_links(small, words, percent, size)
    if largest > task_shingles:
        links = links.unionByName(_links_of_large(
            with_text.where(F.col("cluster_shingles") > task_shingles), words, percent, size,
            task_shingles))
    components = connected_components(links)
    labelled = classes.join(components, "id", "left").select(
        "high", "low", "n_shingles", F.coalesce("component", "id").alias("component_id"))
    joined = signed.join(labelled, ["high", "low", "n_shingles"], "left")
    component = F.when(F.col("doc_id").isNotNull(), F.coalesce("component_id", "doc_id"))
    return joined.select("doc_id", "n_shingles", component.alias("component_id")).withColumn(
        "kept", F.coalesce(F.col("doc_id") == F.col("component_id"), F.lit(True)))
