"""Removal of long byte strings that an earlier document already holds.

The steps are those of a suffix array built by refining buckets, arranged so
that texts move only once and no step sees the whole corpus:

1. Each string of LENGTH bytes picks one q-gram inside it by its hash, so equal
   strings pick equal q-grams. Every group of documents reports its q-grams, and
   those in more than one document are the buckets worth refining.
2. For each occurrence in such a bucket the bytes around it are gathered. Their
   positions are refined by sorting on the bucket of the position and that of a
   later offset, which doubles the length that a bucket stands for, until a
   bucket means LENGTH equal bytes.
3. A string whose bucket has a smaller doc_id is removed from its document.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

LENGTH = 50
GRAM = 20
CHOICES = LENGTH - GRAM + 1

# Texts of one group, and of the groups whose buckets one task refines.
GROUP_BYTES = 8 << 20
BUCKET_BYTES = 16 << 20
# Texts are hashed in pieces of this size; the positions in one fit POSITION.
PIECE_BYTES = 1 << 20
POSITION = np.uint64((1 << 24) - 1)

MULTIPLIERS = np.array([0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9,
                        0xBF58476D1CE4E5B9], dtype=np.uint64)
Q = np.uint64


def _eight_bytes(data: bytes) -> np.ndarray:
    """The eight bytes from every position, as one integer each."""
    return np.ndarray((len(data) - 7,), "<u8", data, strides=(1,))


def _pieces(texts: list[bytes]) -> Iterator[tuple[bytes, np.ndarray, np.ndarray, np.ndarray]]:
    """Texts joined to pieces: bytes, and each part's text, start there and end
    in the piece. Parts of one huge text overlap by LENGTH - 1 bytes."""
    parts, size = [], 0

    def joined():
        ends = np.cumsum([len(p[2]) for p in parts])
        return (b"".join(p[2] for p in parts), np.array([p[0] for p in parts]),
                np.array([p[1] for p in parts]), ends)

    for i, text in enumerate(texts):
        for start in range(0, max(len(text) - LENGTH + 1, 0), PIECE_BYTES):
            part = text[start:start + PIECE_BYTES + LENGTH - 1]
            if parts and size + len(part) > PIECE_BYTES:
                yield joined()
                parts, size = [], 0
            parts.append((i, start, part))
            size += len(part)
    if parts:
        yield joined()


def _chosen_grams(data: bytes, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """For runs of strings that pick the same q-gram: its hash, and the first
    and last + 1 position of the strings."""
    eight, n = _eight_bytes(data), len(data) - GRAM + 1
    hashes = (eight[:n] * MULTIPLIERS[0] + eight[8:8 + n] * MULTIPLIERS[1]
              + eight[GRAM - 8:GRAM - 8 + n] * MULTIPLIERS[2])
    hashes = (hashes ^ (hashes >> Q(29))) * MULTIPLIERS[3]
    hashes ^= hashes >> Q(32)
    least, span = (hashes & ~POSITION) | np.arange(n, dtype=np.uint64), 1
    while span < CHOICES:
        step = min(span, CHOICES - span)
        least = np.minimum(least[:-step], least[step:])
        span += step
    at = (least & POSITION).astype(np.int64)
    crossing = (ends[:-1, None] - np.arange(1, LENGTH)).ravel()
    at[crossing[crossing >= 0]] = -1
    first = np.flatnonzero(np.r_[True, at[1:] != at[:-1]])
    last = np.r_[first[1:], len(at)]
    real = at[first] >= 0
    return hashes[at[first[real]]], first[real], last[real]


def _keys(hashes: np.ndarray, parts: int) -> np.ndarray:
    """Part and 32 further bits of a hash, as one integer."""
    return (hashes % Q(parts) << Q(32)) | (hashes >> Q(32))


def _by_part(keys: np.ndarray) -> Iterator[tuple[int, slice]]:
    """Slices of sorted ``keys`` that share a part."""
    part = (keys >> Q(32)).astype(np.int64)
    cuts = np.flatnonzero(np.r_[True, part[1:] != part[:-1], True]) if len(part) else []
    for a, b in zip(cuts, cuts[1:]):
        yield int(part[a]), slice(a, b)


def _ordered(docs: pa.Table) -> tuple[list[int], list[bytes]]:
    """Ids and texts of a group by id, then text; rows without an id come last."""
    rows = docs.select(["doc_id", "text"]).sort_by([("doc_id", "ascending"), ("text", "ascending")])
    return rows["doc_id"].to_pylist(), rows["text"].to_pylist()


def _with_ids(docs: pa.Table) -> tuple[list[int], list[bytes]]:
    return _ordered(docs.select(["doc_id", "text"]).drop_null())


def _bases(ids: list[int], texts: list[bytes]) -> list[int]:
    """Where each text begins if the texts that share an id follow one another, so
    that an id and a place tell them apart."""
    out: list[int] = []
    for i, doc_id in enumerate(ids):
        out.append(out[-1] + len(texts[i - 1]) if i and ids[i - 1] == doc_id else 0)
    return out


def _table(schema: list[tuple[str, pa.DataType]], rows: list[tuple]) -> pa.Table:
    columns = zip(*rows) if rows else [[] for _ in schema]
    return pa.table({n: pa.array(list(c), t) for (n, t), c in zip(schema, columns)})


def refined_buckets(data: bytes) -> np.ndarray:
    """For every position, a number that equal strings of LENGTH bytes share.

    Buckets of eight bytes are refined by sorting on pairs of the bucket at a
    position and the bucket at a later offset, each round reusing the last.
    """
    buckets, covered = np.unique(_eight_bytes(data), return_inverse=True)[1], 8
    while covered < LENGTH:
        later = min(covered, LENGTH - covered)
        pairs = buckets[:-later].astype(np.uint64) << Q(32) | buckets[later:].astype(np.uint64)
        buckets, covered = np.unique(pairs, return_inverse=True)[1], covered + later
    return buckets


def _covered_strings(regions: list[bytes], keys: np.ndarray, docs: np.ndarray) -> dict:
    """For regions that share a q-gram with a different region: which of their
    strings a smaller document has. ``docs`` has each region's smallest one."""
    _, inverse, counts = np.unique(keys, return_inverse=True, return_counts=True)
    shared = np.flatnonzero(counts[inverse] > 1)
    if not len(shared):
        return {}
    sizes = np.array([len(regions[i]) for i in shared])
    starts = np.cumsum(sizes) - sizes
    buckets = refined_buckets(b"".join(regions[i] for i in shared))
    strings = sizes - LENGTH + 1
    owner = np.repeat(np.arange(len(shared)), strings)
    at = np.arange(strings.sum()) - np.repeat(np.cumsum(strings) - strings, strings)
    bucket, doc = buckets[starts[owner] + at], docs[shared][owner]
    least = np.full(buckets.max() + 1, np.iinfo(np.int64).max)
    np.minimum.at(least, bucket, doc)
    covered = np.split(least[bucket] < doc, np.cumsum(strings)[:-1])
    return {int(i): c for i, c in zip(shared, covered) if c.any()}


def remove_repeats(docs: DataFrame, with_text: bool = False) -> DataFrame:
    """Remove each byte covered by a LENGTH-byte string that also starts in a
    document with a smaller ``doc_id``.

    Texts are taken as UTF-8; strings are judged on the input, not on what is
    left, and never span documents. Gives doc_id, n_bytes, n_removed, n_spans
    (runs removed), kept_sha256 and, with ``with_text``, the bytes ``kept``. A
    NULL text is empty. A row without a doc_id stays whole and covers nothing.
    Rows that share an id are judged each on its own text and do not cover each
    other. Further columns are not used; an empty table gives an empty result.
    """
    total = docs.agg(F.coalesce(F.sum(F.octet_length("text")), F.lit(0))).first()[0]
    groups, parts = int(total // GROUP_BYTES) + 1, int(total // BUCKET_BYTES) + 1
    # The same exchange serves all three steps that read texts.
    grouped = docs.select(F.pmod(F.xxhash64("doc_id"), F.lit(groups)).cast("int").alias("group"),
                          "doc_id", F.coalesce("text", F.lit("")).cast("binary").alias("text"))

    def report(group: tuple, table: pa.Table) -> pa.Table:
        _, texts = _with_ids(table)
        found = [_chosen_grams(data, ends)[0] for data, _, _, ends in _pieces(texts)]
        keys = np.unique(_keys(np.concatenate(found), parts)) if found else np.empty(0, np.uint64)
        rows = [(part, group[0].as_py(), keys[s].astype("<u4").tobytes())
                for part, s in _by_part(keys)]
        return _table([("part", pa.int32()), ("group", pa.int32()), ("keys", pa.binary())], rows)

    def repeated(part: tuple, table: pa.Table) -> pa.Table:
        reported = [np.frombuffer(k, "<u4") for k in table["keys"].to_pylist()]
        every = np.sort(np.concatenate(reported))
        several = np.unique(every[1:][every[1:] == every[:-1]])
        rows = []
        for group, keys in zip(table["group"].to_pylist(), reported):
            both = np.intersect1d(keys, several, assume_unique=True)
            if len(both):
                rows.append((group, part[0].as_py(), both.tobytes()))
        return _table([("group", pa.int32()), ("part", pa.int32()), ("keys", pa.binary())], rows)

    def gather(table: pa.Table, answers: pa.Table) -> pa.Table:
        ids, texts = _with_ids(table)
        bases = _bases(ids, texts)
        elsewhere = [Q(p) << Q(32) | np.frombuffer(k, "<u4").astype(np.uint64)
                     for p, k in zip(answers["part"].to_pylist(), answers["keys"].to_pylist())]
        found = []
        for data, text, offset, ends in _pieces(texts):
            hashes, first, last = _chosen_grams(data, ends)
            part = np.searchsorted(ends, first, side="right")
            begins = np.r_[0, ends[:-1]][part]
            found.append((_keys(hashes, parts), text[part], first - begins + offset[part],
                          last - first))
        if not found:
            return _table(REGIONS, [])
        keys, text, start, strings = (np.concatenate(c) for c in zip(*found))
        wanted, counts = np.unique(keys, return_counts=True)
        wanted = np.union1d(wanted[counts > 1], np.concatenate(elsewhere) if elsewhere else wanted[:0])
        chosen = np.flatnonzero(np.isin(keys, wanted))
        chosen = chosen[np.argsort(keys[chosen], kind="stable")]
        group = table["group"][0].as_py()
        rows = []
        for part, s in _by_part(keys[chosen]):
            # One entry for each region of the group, with all places that have it.
            regions: dict[tuple[int, bytes], list[tuple[int, int]]] = {}
            for i in chosen[s].tolist():
                a = int(start[i])
                region = texts[text[i]][a:a + int(strings[i]) + LENGTH - 1]
                regions.setdefault((int(keys[i]), region), []).append(
                    (ids[text[i]], a + bases[text[i]]))
            places = np.array([p for ps in regions.values() for p in ps], dtype="<i8")
            rows.append((part, group, np.array([k for k, _ in regions], "<u8").astype("<u4").tobytes(),
                         np.array([len(r) for _, r in regions], "u1").tobytes(),
                         b"".join(r for _, r in regions),
                         np.array([len(p) for p in regions.values()], "<u4").tobytes(),
                         places[:, 0].tobytes(), places[:, 1].tobytes()))
        return _table(REGIONS, rows)

    def judge(table: pa.Table) -> pa.Table:
        number: dict[tuple[int, bytes], int] = {}
        least, rows = [], []
        for row in table.to_pylist():
            keys, sizes = np.frombuffer(row["keys"], "<u4"), np.frombuffer(row["sizes"], "u1")
            ends = np.cumsum(sizes, dtype=np.int64)
            n = np.frombuffer(row["counts"], "<u4").astype(np.int64)
            ids, starts = np.frombuffer(row["ids"], "<i8"), np.frombuffer(row["starts"], "<i8")
            own = []
            for key, a, b in zip(keys.tolist(), (ends - sizes).tolist(), ends.tolist()):
                own.append(number.setdefault((key, row["bytes"][a:b]), len(number)))
            least += [np.iinfo(np.int64).max] * (len(number) - len(least))
            for region, doc in zip(own, np.minimum.reduceat(ids, np.cumsum(n) - n).tolist()):
                least[region] = min(least[region], doc)
            rows.append((row["group"], np.repeat(own, n), np.repeat(sizes, n), ids, starts))
        smallest = np.array(least)
        partly = _covered_strings([r for _, r in number],
                                  np.array([k for k, _ in number], dtype=np.uint64), smallest)
        has_part = np.zeros(len(number), dtype=bool)
        has_part[list(partly)] = True
        out = []
        for group, region, size, ids, starts in rows:
            whole = ids > smallest[region]
            spans = [np.column_stack([ids, starts, starts + size])[whole]]
            for i in np.flatnonzero(~whole & has_part[region]):
                at = np.flatnonzero(partly[int(region[i])]) + starts[i]
                spans.append(np.column_stack([np.full(len(at), ids[i]), at, at + LENGTH]))
            ids, starts, ends = np.concatenate(spans).astype("<i8").T
            if len(ids):
                out.append((group, ids.tobytes(), starts.tobytes(), ends.tobytes()))
        return _table(SPANS, out)

    def cut(table: pa.Table, spans: pa.Table) -> pa.Table:
        ids, starts, ends = (np.concatenate([np.frombuffer(b, "<i8") for b in spans[c].to_pylist()]
                                            or [np.empty(0, "<i8")])
                             for c in ("ids", "starts", "ends"))
        order = np.argsort(ids, kind="stable")
        ids, starts, ends = ids[order], starts[order], ends[order]
        rows = []
        doc_ids, texts = _ordered(table)
        for doc_id, text, base in zip(doc_ids, texts, _bases(doc_ids, texts)):
            a, b = np.searchsorted(ids, [doc_id, doc_id + 1]) if doc_id is not None else (0, 0)
            own = a + np.flatnonzero((starts[a:b] >= base) & (starts[a:b] < base + len(text)))
            removed = runs = 0
            if len(own):
                change = np.zeros(len(text) + 1, dtype=np.int32)
                np.add.at(change, starts[own] - base, 1)
                np.add.at(change, ends[own] - base, -1)
                gone = np.cumsum(change[:-1]) > 0
                removed = int(gone.sum())
                runs = int(gone[0]) + int((gone[1:] & ~gone[:-1]).sum())
                text = np.frombuffer(text, np.uint8)[~gone].tobytes()
            rows.append((doc_id, len(text) + removed, removed, runs,
                         hashlib.sha256(text).hexdigest(), *[text] * with_text))
        return _table(RESULT + [("kept", pa.binary())] * with_text, rows)

    binary = lambda *names: ", ".join(f"{n} binary" for n in names)
    answers = grouped.groupBy("group").applyInArrow(
        report, "part int, group int, keys binary").groupBy("part").applyInArrow(
        repeated, "group int, part int, keys binary")
    regions = grouped.groupBy("group").cogroup(answers.groupBy("group")).applyInArrow(
        gather, "part int, group int, "
        + binary("keys", "sizes", "bytes", "counts", "ids", "starts"))
    spans = regions.groupBy("part").applyInArrow(
        judge, "group int, " + binary("ids", "starts", "ends"))
    return grouped.groupBy("group").cogroup(spans.groupBy("group")).applyInArrow(
        cut, "doc_id long, n_bytes long, n_removed long, n_spans long, kept_sha256 string"
        + ", kept binary" * with_text)


REGIONS = [("part", pa.int32()), ("group", pa.int32()), ("keys", pa.binary()),
           ("sizes", pa.binary()), ("bytes", pa.binary()), ("counts", pa.binary()),
           ("ids", pa.binary()), ("starts", pa.binary())]
SPANS = [("group", pa.int32()), ("ids", pa.binary()), ("starts", pa.binary()),
         ("ends", pa.binary())]
RESULT = [("doc_id", pa.int64()), ("n_bytes", pa.int64()), ("n_removed", pa.int64()),
          ("n_spans", pa.int64()), ("kept_sha256", pa.string())]
