"""Resampling, vector codes and license notices against brute-force versions.

All texts and vectors here are made up for the tests.
"""

from __future__ import annotations

import hashlib
import math
import random
import re
from zlib import crc32

import numpy as np
import pytest

from enrolytics.llm import license_scan, resampling, vector_codes
from enrolytics.llm.byte_words import words_in

DOCS = "doc_id long, text string, weight string, rank string"
WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def plain_words(text: str | None) -> list[str]:
    return WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


@pytest.fixture(scope="module")
def docs(spark):
    pick = random.Random(4)
    words = ["The", "apple", "é漢", "x9", "rivER", "stone", "İ", "a_b", "moon\x00sun"]
    texts = [" ".join(pick.choice(words) for _ in range(pick.randrange(60))) for _ in range(120)]
    texts += [None, "", "  ", "word " * 50_000, texts[0], "apple " * 30, "apple " * 30]
    return spark.createDataFrame([(i, t, "w", "r") for i, t in enumerate(texts)], DOCS)


def test_words_of_bytes_equal_words_of_characters(docs):
    for row in docs.collect():
        assert [w.decode() for w in words_in((row.text or "").encode())] == plain_words(row.text)


def features(text: str | None, longest: int) -> list[str]:
    words = plain_words(text)
    return [" ".join(words[i:i + n]) for n in range(1, longest + 1)
            for i in range(len(words) - n + 1)]


@pytest.mark.parametrize("longest", [1, 3])
def test_importance_ranks_equal_a_plain_version(spark, docs, longest):
    target = spark.createDataFrame([("apple stone",), (None,), ("Apple x9 river",)], "text string")
    buckets, everything = 97, docs.collect()

    def counts(texts):
        out = [0] * buckets
        for text in texts:
            for feature in features(text, longest):
                out[crc32(feature.encode()) % buckets] += 1
        return out

    source, wanted = counts(r.text for r in everything), counts(r.text for r in target.collect())
    want = []
    for row in everything:
        runs = features(row.text, longest)
        gains = [math.floor(1000 * math.log(
            (wanted[b] + 1) * (sum(source) + buckets) / ((source[b] + 1) * (sum(wanted) + buckets))))
            for b in (crc32(f.encode()) % buckets for f in runs)]
        weight = sum(gains) // len(gains) if gains else 0
        h = int(hashlib.sha256(f"2024:{row.doc_id}".encode()).hexdigest()[:8], 16)
        noise = math.floor(-1000 * math.log(-math.log((h + 0.5) / 4294967296)))
        want.append([row.doc_id, len(runs), weight, weight + noise, None])
    able = sorted((r for r in want if len(plain_words(everything[r[0]].text)) >= 20),
                  key=lambda r: (-r[3], r[0]))
    for rank, row in enumerate(able[:len(able) * 30 // 100], 1):
        row[4] = rank
    ranks = resampling.importance_ranks(docs, target, longest, buckets, percent=30)
    assert sorted(map(list, ranks.collect())) == want
    drawn = resampling.drawn_documents(docs, ranks)
    assert drawn.columns == docs.columns and drawn.count() == len(able) * 30 // 100


def test_ranks_of_odd_tables(spark, docs):
    empty = docs.where("false")
    assert resampling.importance_ranks(empty, docs).count() == 0
    twice = docs.unionByName(docs).unionByName(spark.createDataFrame(
        [(None, "apple " * 30, None, None)] * 2, DOCS))
    rows = resampling.importance_ranks(twice, empty, percent=100).collect()
    assert len(rows) == twice.count()
    ranks = sorted(r["rank"] for r in rows if r["rank"])
    assert ranks == list(range(1, len(ranks) + 1))


def plain_codes(rows: list[tuple[int, list[int]]], parts: int, entries: int, rounds: int):
    rows = sorted(rows)
    width = len(rows[0][1]) // parts
    cut = [[v[p * width:(p + 1) * width] for _, v in rows] for p in range(parts)]
    out, books = [], []
    for own in cut:
        book = [list(v) for v in own[:entries]]

        def nearest(v, book=book):
            return min((sum((a - b) ** 2 for a, b in zip(v, e)), i) for i, e in enumerate(book))

        for _ in range(rounds):
            groups = {}
            for v in own:
                groups.setdefault(nearest(v)[1], []).append(v)
            for i, group in groups.items():
                book[i] = [sum(c) // len(group) for c in zip(*group)]
        out.append([nearest(v) for v in own])
        books.append(book)
    return {i: ([part[k][1] for part in out], sum(part[k][0] for part in out))
            for k, (i, _) in enumerate(rows)}, books


def test_vector_codes_equal_a_plain_version(spark):
    pick = np.random.default_rng(6)
    centres = pick.normal(size=(12, 8))
    rows = [(i, (centres[i % 12] + 0.1 * pick.normal(size=8)).tolist(), i % 3 or None, "x")
            for i in range(500)]
    rows += [(i, rows[7][1], 1, "x") for i in range(500, 620)]  # one vector many times
    odd = [None, [], [None] + [0.5] * 7, [float("nan")] * 8, [float("inf")] * 8, [1.0] * 7, [1.0] * 4]
    rows += [(1000 + i, v, 1, "x") for i, v in enumerate(odd)]
    vectors = spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int, code string")
    coded, books = vector_codes.compress(vectors.repartition(5), parts=2, entries=20, rounds=3)
    whole = [(i, [math.floor(1024 * x) for x in v]) for i, v, *_ in rows[:620]]
    want, want_books = plain_codes(whole, 2, 20, 3)
    assert books.tolist() == want_books
    assert {r.vec_id: (r.codes, r.error) for r in coded.collect()} == want
    digests = vector_codes.codes_with_label_errors(coded, books).collect()
    label = {i: lab for i, _, lab, _ in rows}
    assert len(digests) == 620
    for r in digests:
        assert r.code == "".join(f"{c:02x}" for c in want[r.vec_id][0])
        assert r.label_error == sum(e for i, (_, e) in want.items() if label[i] == label[r.vec_id])
    near = vector_codes.decode(want[3][0], books)
    assert np.abs(near - rows[3][1]).max() < 1


def test_codes_of_few_vectors_and_none(spark):
    schema = "vec_id long, embedding array<float>, label int"
    few = spark.createDataFrame([(2, [1.0, 2.0], 1), (1, [-0.3, 0.5], None)], schema)
    coded, books = vector_codes.compress(few, parts=2)
    assert {r.vec_id: (r.codes, r.error) for r in coded.collect()} == {1: ([0, 0], 0), 2: ([1, 1], 0)}
    assert vector_codes.codes_with_label_errors(
        *vector_codes.compress(few.where("false"), parts=2)).count() == 0


def test_tree_search_equals_comparing_all():
    pick = np.random.default_rng(9)
    for size, entries, spread in ((1, 1, 5), (300, 40, 3), (2000, 256, 400), (500, 30, 0)):
        parts = pick.integers(-spread, spread + 1, (size, 4))
        book = pick.integers(-spread, spread + 1, (entries, 4))
        near, counts, sums = vector_codes.assign(parts, book)
        want = ((parts[:, None] - book[None]) ** 2).sum(axis=2).argmin(axis=1)
        assert (near == want).all()
        assert (counts == np.bincount(want, minlength=entries)).all()
        assert (sums == [parts[want == e].sum(axis=0) for e in range(entries)]).all()


NOTICE = ("test", "alpha beta gamma delta epsilon zeta eta beta")


def test_license_blocks_equal_comparing_every_block():
    template = tuple(words_in(NOTICE[1].encode()))
    known = sorted(set(template))
    pick = random.Random(8)
    for _ in range(300):
        rarity = {w: pick.randrange(5) for w in known}
        order = {w: i for i, w in enumerate(sorted(known, key=lambda w: (rarity[w], w)))}
        one = license_scan.Template("test", template, order, 6, False)
        rare = license_scan.rare_words([one])
        words = [pick.choice([*known, b"other"]) for _ in range(pick.randrange(60))]
        want = {i: len(held) / 7 for i in range(len(words)) if words[i] in order
                and len(held := set(words[i:i + 8]) & set(known)) >= 6}
        got = license_scan._blocks(words, one, [i for i, w in enumerate(words) if w in rare])
        assert {m.start: m.share for m in got} == want


def test_license_phrases_and_notices(spark):
    texts = ["Released UNDER the MIT-License. under the mit license", "CC BY-NC\n4.0 cc by nc by nc",
             "apache license, version 2 and mit license under the", None, "", "x " * 60_000 + "cc by nc",
             "This work is licenced under the GNU General Public License, version 3.",
             "the general public may license a work under version 3"]
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)],
                                 "doc_id long, text string, notices string")
    scanned = license_scan.license_notices(docs)
    rows = {r.doc_id: r for r in license_scan.notice_digests(scanned).collect()}
    phrases = {label: plain_words(phrase) for label, phrase in license_scan.PHRASES}
    for i, text in enumerate(texts):
        words = plain_words(text)
        places = sorted((at, label) for label, phrase in phrases.items()
                        for at in range(len(words)) if words[at:at + len(phrase)] == phrase)
        r = rows[i]
        assert (r.n_words, r.n_base) == (len(words), len(places))
        assert (r.first_word, r.last_word) == ((places[0][0], places[-1][0]) if places else (None, None))
        assert r.base_labels == ",".join(sorted({label for _, label in places}))
        assert set(filter(None, r.base_labels.split(","))) <= set(r.labels.split(","))
    assert rows[6].labels == "gpl-3" and 0.85 <= rows[6].score < 1
    assert rows[7].labels == "" and rows[7].score == 0
    assert license_scan.license_notices(docs.where("false")).count() == 0
