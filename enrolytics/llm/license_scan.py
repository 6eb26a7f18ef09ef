"""License notices in texts, also reworded ones, by an exact set-similarity join.

Each notice is a template: a set of words. A block of a text is any run of as
many words as the template has; it matches when it holds the wanted share of
the template's words. All such blocks are found without comparing every block:

* prefix filter: words are ordered by how often they occur in all texts,
  rarest first. A matching block holds one of the template's first words in
  that order, so only blocks around these are looked at;
* length filter: the words around it that belong to the template have to be
  enough for a match;
* positional filter: a block is found from its rarest word, so only words that
  follow it in the order count towards a match.

Templates are few and short, so each task gets them all and texts stay in place.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .byte_words import utf8, words_in

# Phrases that name a license when they stand word for word.
PHRASES = (("mit", "under the mit license"), ("apache-2", "apache license version 2"),
           ("cc-by-nc", "cc by nc"))

# Wording of common license notices.
NOTICES = (
    ("apache-2", "Licensed under the Apache License, Version 2.0"),
    ("apache-2", "Unless required by applicable law or agreed to in writing, software distributed "
                 "under the License is distributed on an \"AS IS\" BASIS, WITHOUT WARRANTIES OR "
                 "CONDITIONS OF ANY KIND, either express or implied"),
    ("bsd", "Redistribution and use in source and binary forms, with or without modification, are "
            "permitted provided that the following conditions are met"),
    ("cc-by-nc", "This work is licensed under a Creative Commons Attribution-NonCommercial license"),
    ("gpl-3", "This work is licensed under the GNU General Public License, version 3"),
    ("gpl-3", "This program is free software: you can redistribute it and/or modify it under the "
              "terms of the GNU General Public License as published by the Free Software "
              "Foundation, either version 3 of the License"),
    ("mit", "Permission is hereby granted, free of charge, to any person obtaining a copy of this "
            "software and associated documentation files"),
    ("mit", "Released under the MIT License"),
)

CONTAINMENT = 0.85


class Template(NamedTuple):
    label: str
    words: tuple[bytes, ...]
    order: dict[bytes, int]  # place of each different word, rarest first
    needed: int  # different words that a matching block holds
    verbatim: bool


class Match(NamedTuple):
    label: str
    start: int  # in words, from 0
    end: int
    share: float  # of the template's different words
    verbatim: bool


def word_frequencies(texts: DataFrame, vocabulary: set[bytes]) -> dict[bytes, int]:
    """How often all ``texts`` hold each word of ``vocabulary``."""

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total: Counter = Counter()
        for batch in batches:
            for text in batch["text"]:
                total.update(filter(vocabulary.__contains__, words_in(text)))
        yield pd.DataFrame({"word": list(total), "n": np.array(list(total.values()), dtype="int64")})

    counted = texts.select(utf8().alias("text")).mapInPandas(count, "word binary, n long")
    return {bytes(r["word"]): r["n"]
            for r in counted.groupBy("word").agg(F.sum("n").alias("n")).collect()}


def ordered_templates(texts: DataFrame, phrases: tuple[tuple[str, str], ...] = PHRASES,
                      notices: tuple[tuple[str, str], ...] = NOTICES,
                      containment: float = CONTAINMENT) -> list[Template]:
    """The templates with their words in order of frequency in ``texts``."""
    worded = [(label, tuple(words_in(text.encode())), verbatim)
              for group, verbatim in ((phrases, True), (notices, False)) for label, text in group]
    counts = word_frequencies(texts, {w for _, words, _ in worded for w in words})
    out = []
    for label, words, verbatim in worded:
        by_rarity = sorted(set(words), key=lambda w: (counts.get(w, 0), w))
        needed = len(by_rarity) if verbatim else math.ceil(containment * len(by_rarity))
        out.append(Template(label, words, {w: i for i, w in enumerate(by_rarity)}, needed, verbatim))
    return out


def _blocks(words: list[bytes], template: Template, rare_at: list[int]) -> list[Match]:
    """Matching blocks in order, those that start with a word of the template.
    Each is found from its rarest word, which is at one of ``rare_at``."""
    order, needed, length = template.order, template.needed, len(template.words)
    shares: dict[int, float] = {}
    for rare in rare_at:
        known = [(at, order[words[at]])
                 for at in range(max(0, rare - length + 1), min(rare + length, len(words)))
                 if words[at] in order]
        if sum(place >= order[words[rare]] for _, place in known) < needed:
            continue
        for i, (start, _) in enumerate(known):
            if start > rare:
                break
            if start not in shares and start + length > rare:
                held = {place for at, place in known[i:i + length] if at < start + length}
                block = tuple(words[start:start + length])
                if len(held) >= needed and (not template.verbatim or block == template.words):
                    shares[start] = len(held) / len(order)
    return [Match(template.label, start, min(start + length, len(words)), share, template.verbatim)
            for start, share in sorted(shares.items())]


def find_notices(words: list[bytes], templates: list[Template],
                 rare: dict[bytes, list[int]]) -> list[Match]:
    """All places of the phrases, and the best block of each group of overlapping
    ones for every notice; by start, then label."""
    if rare.keys().isdisjoint(words):
        return []
    rare_at: dict[int, list[int]] = {}
    for at, word in enumerate(words):
        for t in rare.get(word, ()):
            rare_at.setdefault(t, []).append(at)
    found = []
    for t, places in rare_at.items():
        best: Match | None = None
        for match in _blocks(words, templates[t], places):
            if match.verbatim:
                found.append(match)
            elif best and match.start < best.end:
                best = max(best, match, key=lambda m: (m.share, -m.start))
            else:
                found += [best] if best else []
                best = match
        found += [best] if best else []
    return sorted(found, key=lambda m: (m.start, m.label, m.end))


def rare_words(templates: list[Template]) -> dict[bytes, list[int]]:
    """The words of which every match holds one, with their templates' numbers."""
    rare: dict[bytes, list[int]] = {}
    for t, template in enumerate(templates):
        for word, place in template.order.items():
            if place <= len(template.order) - template.needed:
                rare.setdefault(word, []).append(t)
    return rare


def license_notices(docs: DataFrame, phrases: tuple[tuple[str, str], ...] = PHRASES,
                    notices: tuple[tuple[str, str], ...] = NOTICES,
                    containment: float = CONTAINMENT) -> DataFrame:
    """Per row of ``docs``: ``doc_id``, ``n_words`` and ``notices``, its license
    notices with label, place in words (end exclusive), share of the template's
    words, and whether a phrase stands there word for word.

    NULL and empty texts have no words and no notices; repeated rows are judged
    each on its own; further columns are not used; an empty table gives an
    empty result. A notice's share is at least ``containment``.
    """
    templates = ordered_templates(docs, phrases, notices, containment)
    rare = rare_words(templates)

    @F.pandas_udf("n_words long, notices array<struct<label string, start long, `end` long, "
                  "share double, verbatim boolean>>")
    def scan(texts: pd.Series) -> pd.DataFrame:
        rows = []
        for text in texts:
            words = words_in(text)
            rows.append((len(words), [m._asdict() for m in find_notices(words, templates, rare)]))
        return pd.DataFrame(rows, columns=["n_words", "notices"])

    return docs.select("doc_id", scan(utf8()).alias("s")).select("doc_id", "s.*")


def notice_digests(scanned: DataFrame) -> DataFrame:
    """Per document, the phrases' number, first and last place and labels, all
    labels, and the greatest share of any notice (0 without one)."""

    def labels(notices: Column) -> Column:
        return F.array_join(F.array_sort(F.array_distinct(
            F.transform(notices, lambda m: m["label"]))), ",")

    phrases = F.filter("notices", lambda m: m["verbatim"])
    starts = F.transform(phrases, lambda m: m["start"])
    return scanned.select(
        "doc_id", "n_words", F.size(phrases).cast("long").alias("n_base"),
        F.array_min(starts).alias("first_word"), F.array_max(starts).alias("last_word"),
        labels(phrases).alias("base_labels"), labels(F.col("notices")).alias("labels"),
        F.coalesce(F.array_max(F.transform("notices", lambda m: m["share"])), F.lit(0.0))
        .alias("score"))
