"""Secrets in texts: fixed patterns, and strings that look randomly drawn.

The fixed patterns find assigned passwords and tokens, access keys and long
hexadecimal strings. All other strings of some length, with digits or without,
are judged by two character Markov models, one of random strings and one of
ordinary identifiers, by the logarithm of their likelihood ratio alone.
"""

from __future__ import annotations

import argparse
import http.client
import http.server
import logging.handlers
import re
import socket
import ssl
import tarfile
import unittest
import urllib.request
import xml.dom.minidom
import xml.sax.handler
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .sampling import sample_by_hash
from .storage import write_once

ASSIGN = re.compile(r"""(?ai)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?"""
                    r"([A-Za-z0-9+/_.=-]+)")
ACCESS = re.compile(r"AKIA[A-Z0-9]+")
HEX = re.compile(r"[0-9a-f]+")
KEYWORDS = ("password", "passwd", "secret", "token", "api")
ASSIGN_CHARS, ACCESS_CHARS, HEX_CHARS = 6, 20, 24
KINDS = ("assign", "access", "hex", "random")

# Long runs hold every access key and hexadecimal string; the models judge shorter ones
# too. In fewer characters, no ratio tells a key from an odd name.
RUN = re.compile(r"[A-Za-z0-9+/_=-]{20,}")
CANDIDATE = re.compile(r"[A-Za-z0-9+/_=-]{12,}")
IDENTIFIER = re.compile(r"[A-Za-z0-9+/_=-]{6,}")
ALPHABET = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/_=-"
CODES = np.full(128, -1)
CODES[[ord(c) for c in ALPHABET]] = np.arange(len(ALPHABET))

# A string is reported when it is this much likelier as a random one, in all
# and for each of its characters.
LEAST_RATIO = 20.0
LEAST_RATIO_A_CHARACTER = 0.5

# Pairs that the overall frequencies count for beside those seen.
BACKOFF = 5.0

Span = tuple[str, int, int]


def base_spans(text: str) -> list[Span]:
    """Matches of the fixed patterns as (kind, start, end) in characters."""
    spans = []
    lower = text.lower()
    if any(word in lower for word in KEYWORDS):
        spans += [("assign", *m.span()) for m in ASSIGN.finditer(text)
                  if len(m[2]) >= ASSIGN_CHARS]
    for run in RUN.finditer(text):
        for kind, pattern, least in (("access", ACCESS, ACCESS_CHARS), ("hex", HEX, HEX_CHARS)):
            spans += [(kind, *m.span()) for m in pattern.finditer(text, *run.span())
                      if m.end() - m.start() >= least]
    return spans


def _pairs(text: str) -> np.ndarray:
    """Codes of the neighbouring characters of a string over ``ALPHABET``."""
    codes = CODES[np.frombuffer(text.encode("ascii"), dtype=np.uint8)]
    return codes[:-1] * len(ALPHABET) + codes[1:]


def library_names() -> list[str]:
    """Names in Python's standard library, and ruled lines, also joined as in paths: ordinary
    strings with capitals and separators, which prose corpora hardly hold."""
    names = {c * 40 for c in "+/_=-"}
    for module in (argparse, http.client, http.server, logging.handlers, socket, ssl, tarfile,
                   unittest, urllib.request, xml.dom.minidom, xml.sax.handler):
        for name, value in vars(module).items():
            names.update([name, *(dir(value) if isinstance(value, type) else ())])
    ordinary = sorted(n for n in names if n.isascii())
    return [*ordinary, "/".join(ordinary), "-".join(ordinary)]


def likelihood_ratios(samples: DataFrame) -> np.ndarray:
    """Train both models; the log ratio for each pair of characters.

    ``samples`` has ``string`` and ``is_random``; :func:`library_names` are ordinary
    too. Only character pairs are
    gathered, so what reaches the driver has a fixed size. A random string may
    draw any character next, so that model is mixed with the even distribution,
    which also covers alphabets that the samples lack.
    """
    size = len(ALPHABET)

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        counts: Counter = Counter()
        for batch in batches:
            for string, is_random in zip(batch["string"], batch["is_random"]):
                counts.update((bool(is_random), int(p)) for p in _pairs(string))
        rows = [(kind, pair, n) for (kind, pair), n in counts.items()]
        yield pd.DataFrame(rows, columns=["is_random", "pair", "n"])

    counted = samples.mapInPandas(count, "is_random boolean, pair int, n long")
    tables = np.zeros((2, size, size))
    for row in counted.groupBy("is_random", "pair").agg(F.sum("n").alias("n")).collect():
        tables[int(row["is_random"])].flat[row["pair"]] += row["n"]
    for name in library_names():
        np.add.at(tables[0].reshape(-1), _pairs(name), 1)
    # After a character seldom seen, the next one follows its overall frequency.
    overall = tables.sum(axis=1, keepdims=True) + 0.5
    overall /= overall.sum(axis=2, keepdims=True)
    ordinary, random = ((tables + BACKOFF * overall)
                        / (tables.sum(axis=2, keepdims=True) + BACKOFF))
    return np.log((random + 1 / size) / 2) - np.log(ordinary)


def labelled_strings(docs: DataFrame, sample_docs: int = 2000) -> DataFrame:
    """Training samples from at most ``sample_docs`` distinct texts, chosen by hash:
    values that a fixed pattern gives away are random strings, all other
    identifiers are ordinary."""
    chosen = sample_by_hash(docs.where("text is not null").select("text"), F.col("text"),
                            sample_docs)

    def label(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for text in batch["text"]:
                spans = [s[1:] for s in base_spans(text)]
                for m in IDENTIFIER.finditer(text):
                    inside = any(a < m.end() and m.start() < b for a, b in spans)
                    if not inside or len(m[0]) >= ACCESS_CHARS:
                        rows.append((m[0], inside))
            yield pd.DataFrame(rows, columns=["string", "is_random"])

    # The sample arrives in one task: deal its texts out before reading them. The strings are
    # written, as two Python steps in a row would hold two Python workers for each core.
    tasks = docs.sparkSession.sparkContext.defaultParallelism
    return write_once(chosen.repartition(tasks).mapInPandas(
        label, "string string, is_random boolean"), "strings")


def find_spans(text: str, ratios: np.ndarray) -> list[Span]:
    """Spans of the fixed patterns and, unless inside one, of random-looking strings,
    ordered by start, then kind."""
    base = base_spans(text)
    spans = list(base)
    for run in CANDIDATE.finditer(text):
        if base and any(a <= run.start() and run.end() <= b for _, a, b in base):
            continue
        ratio = ratios.flat[_pairs(run[0])].sum()
        if ratio >= max(LEAST_RATIO, LEAST_RATIO_A_CHARACTER * len(run[0])):
            spans.append(("random", *run.span()))
    return sorted(spans, key=lambda s: (s[1], KINDS.index(s[0])))


def secret_spans(text: Column, ratios: np.ndarray) -> Column:
    """All secrets of a text as structs of kind, start and end (exclusive), in
    characters. NULL and empty texts have none."""

    @F.pandas_udf('array<struct<kind string, start long, `end` long>>')
    def find(texts: pd.Series) -> pd.Series:
        return pd.Series([[{"kind": k, "start": a, "end": b} for k, a, b in find_spans(t, ratios)]
                          for t in texts])

    return find(F.coalesce(text, F.lit("")))


def masked(text: Column, ratios: np.ndarray, mask: str = "[secret]") -> Column:
    """The text with each secret replaced by ``mask``; overlapping spans count
    as one. A text without secrets, and NULL, stays as it is."""

    @F.arrow_udf("string")
    def hide(texts: pa.Array) -> pa.Array:
        """The texts that change; NULL for others, so that those need not come back."""
        out = []
        for text in (t.as_py() for t in texts):
            kept, at = [], 0
            for _, start, end in find_spans(text, ratios) if text else ():
                if start >= at:
                    kept += [text[at:start], mask]
                at = max(at, end)
            out.append("".join(kept) + text[at:] if at else None)
        return pa.array(out, pa.string())

    return F.coalesce(hide(text), text)


def scan_documents(docs: DataFrame, sample_docs: int = 2000) -> DataFrame:
    """Per document, its secrets as counts, a digest of the fixed patterns'
    spans and the text ``kind:start:end,...`` of all spans.

    One row per input row; an empty table gives an empty result.
    """
    found = docs.select("doc_id", secret_spans(
        F.col("text"), likelihood_ratios(labelled_strings(docs, sample_docs))).alias("found"))
    line = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(
        ":", s["kind"], s["start"], s["end"])), ",")
    of = lambda kind: F.filter("found", lambda s: s["kind"] == kind)
    return found.select(
        "doc_id", *(F.size(of(k)).cast("long").alias(f"n_{k}") for k in KINDS[:3]),
        F.sha2(line(F.filter("found", lambda s: s["kind"] != "random")), 256).alias("base_sha256"),
        line(F.col("found")).alias("spans"))
