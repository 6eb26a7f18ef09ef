"""Best-fit packing of tokenized documents into fixed-length sequences.

The packing is planned on the histogram of piece lengths, which has one row per
length whatever the size of the corpus. Each step of the plan finds the fullest
combination of available lengths (minimum slack) and uses it for as many
sequences as the lengths last. Pieces then find their place by their number
among the pieces of their length.
"""

from __future__ import annotations

import zlib
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from .storage import write_once
from .tokenization import encoder

SEPARATOR = np.zeros(1, dtype="<u4").tobytes()
SALTS = 4096


@dataclass(frozen=True)
class Pattern:
    """``repeats`` sequences of equal make-up: ``counts[n]`` pieces of each length."""

    counts: dict[int, int]
    repeats: int


def fullest(available: dict[int, int], capacity: int) -> dict[int, int]:
    """The combination of available lengths with the largest sum up to
    ``capacity`` that holds the longest length.

    Bit s of ``reached`` says that a sum s can be made. Lengths are added from
    the longest down, in powers of two of their number, until the capacity is
    met exactly; the steps are then walked back to read off the combination.
    """
    longest = max(available)
    mask = (1 << (capacity - longest + 1)) - 1
    reached, steps = 1, []
    for length in sorted(available, reverse=True):
        left = min(available[length] - (length == longest), (capacity - longest) // length)
        times = 1
        while left > 0:
            times = min(times, left)
            steps.append((length, times, reached))
            reached |= (reached << (length * times)) & mask
            left -= times
            times *= 2
        if reached >> (capacity - longest):
            break
    total = reached.bit_length() - 1
    counts = {longest: 1}
    for length, times, before in reversed(steps):
        if not before >> total & 1:
            counts[length] = counts.get(length, 0) + times
            total -= length * times
    return counts


def plan(histogram: dict[int, int], capacity: int) -> list[Pattern]:
    """Patterns that together use every piece of ``histogram`` once."""
    available = {length: count for length, count in histogram.items() if count}
    patterns = []
    while available:
        counts = fullest(available, capacity)
        repeats = min(available[length] // n for length, n in counts.items())
        patterns.append(Pattern(counts, repeats))
        for length, n in counts.items():
            available[length] -= n * repeats
            if not available[length]:
                del available[length]
    return patterns


def _places(patterns: list[Pattern]) -> dict[int, np.ndarray]:
    """Per length, rows of (first piece number, pieces a sequence, first
    sequence, offset in the sequence), ordered by piece number."""
    rows: dict[int, list[tuple[int, int, int, int]]] = {}
    used: dict[int, int] = {}
    sequence = 0
    for pattern in patterns:
        offset = 0
        for length, n in pattern.counts.items():
            first = used.get(length, 0)
            rows.setdefault(length, []).append((first, n, sequence, offset))
            used[length] = first + n * pattern.repeats
            offset += length * n
        sequence += pattern.repeats
    return {length: np.array(r, dtype=np.int64) for length, r in rows.items()}


def tokenized_pieces(docs: DataFrame, capacity: int, path: str | None = None,
                     with_ids: bool = False) -> DataFrame:
    """Each document's ids and a closing 0, cut into pieces of ``capacity``
    tokens of which the first may be shorter.

    Gives doc_id, piece, start, length, ids_crc32 and, with ``with_ids``, the
    packed ids. A NULL or empty text is one piece holding the closing 0.
    """
    fields = "piece int, start long, length long, ids_crc32 long"
    schema = f"array<struct<{fields}{', ids binary' if with_ids else ''}>>"
    kinds = {"piece": pa.int32(), "start": pa.int64(), "length": pa.int64(),
             "ids_crc32": pa.int64()} | ({"ids": pa.binary()} if with_ids else {})

    @F.arrow_udf(schema)
    def cut(texts: pa.Array) -> pa.Array:
        out = []
        for ids in encoder(path).packed_ids(t.as_py() for t in texts):
            ids += SEPARATOR
            size = len(ids) // 4
            cuts = [0, *range(size % capacity or capacity, size + 1, capacity)]
            out.append([{"piece": k, "start": a, "length": b - a,
                         "ids_crc32": zlib.crc32(ids[4 * a:4 * b])}
                        | ({"ids": ids[4 * a:4 * b]} if with_ids else {})
                        for k, (a, b) in enumerate(zip(cuts, cuts[1:]))])
        return pa.array(out, pa.list_(pa.struct(kinds)))

    text = F.coalesce("text", F.lit(""))
    return docs.select("doc_id", F.inline(cut(text)))


def pack(docs: DataFrame, capacity: int = 2048, path: str | None = None,
         with_ids: bool = False) -> DataFrame:
    """Pack every document into sequences of at most ``capacity`` tokens.

    Gives the columns of :func:`tokenized_pieces` with ``sequence_id`` and the
    piece's ``offset`` there; a sequence has no gaps. Repeated rows are packed
    as often as they occur, an empty table gives an empty result, and columns
    other than ``doc_id`` and ``text`` are not read.
    """
    salt = F.pmod(F.xxhash64("doc_id", "piece"), F.lit(SALTS)).cast("int")
    pieces = write_once(tokenized_pieces(docs, capacity, path, with_ids)
                        .withColumn("salt", salt), "pieces")
    # Pieces of one length are numbered within salts, so that a length that a
    # large part of the corpus has is spread over many tasks.
    groups = pieces.groupBy("length", "salt").agg(F.count("*").alias("n"))
    before = F.sum("n").over(Window.partitionBy("length").orderBy("salt")) - F.col("n")
    numbered = pieces.withColumn("number", F.row_number().over(
        Window.partitionBy("length", "salt").orderBy("doc_id", "piece")) - 1)
    numbered = numbered.join(groups.select("length", "salt", before.alias("before")),
                             ["length", "salt"])
    histogram = {r["length"]: r["n"] for r in
                 pieces.groupBy("length").agg(F.count("*").alias("n")).collect()}
    places = _places(plan(histogram, capacity))

    @F.pandas_udf("struct<sequence_id long, offset long>")
    def place(lengths: pd.Series, numbers: pd.Series) -> pd.DataFrame:
        out = np.empty((len(lengths), 2), dtype=np.int64)
        for length, at in lengths.groupby(lengths).indices.items():
            rows, number = places[length], numbers.to_numpy()[at]
            first, n, sequence, offset = rows[
                np.searchsorted(rows[:, 0], number, side="right") - 1].T
            out[at, 0] = sequence + (number - first) // n
            out[at, 1] = offset + (number - first) % n * length
        return pd.DataFrame(out, columns=["sequence_id", "offset"])

    columns = [c for c in pieces.columns if c != "salt"]
    placed = numbered.withColumn("place", place("length", F.col("number") + F.col("before")))
    return placed.select(*columns, "place.*")


def sequences(packed: DataFrame) -> DataFrame:
    """The packed sequences themselves: ``sequence_id`` and its token ids as
    little-endian 32-bit integers, from pieces packed with their ids."""
    ordered = F.array_sort(F.collect_list(F.struct("offset", "ids")))
    joined = F.aggregate(ordered, F.lit(b""), lambda ids, piece: F.concat(ids, piece["ids"]))
    return packed.groupBy("sequence_id").agg(joined.alias("ids"))
