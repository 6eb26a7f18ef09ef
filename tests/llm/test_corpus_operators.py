"""The corpus operators against brute-force versions and on odd rows.

All texts, conversations and credentials here are made up for the tests.
"""

from __future__ import annotations

import hashlib
import itertools
import random
import re
import tracemalloc

import numpy as np
import pytest
from pyspark.sql import functions as F

from enrolytics.llm import (chat_format, components, decontamination, host_reputation,
                            near_duplicates, packing, repeated_text, sampling, secret_scan,
                            tokenization, toxicity, vector_search)

DOCS = "doc_id long, text string, row string, key string"
WORDS = [f"w{i}" for i in range(300)]


@pytest.fixture(scope="module")
def docs(spark):
    """Near copies, exact copies, ties, NULL, empty, one very long text, and
    columns named like the operators' own."""
    pick = random.Random(3)
    base = [pick.choice(WORDS) for _ in range(90)]
    texts = []
    for changes in (0, 0, 1, 2, 4, 6, 9, 14, 30):
        words = list(base)
        for _ in range(changes):
            words[pick.randrange(90)] = pick.choice(WORDS)
        texts.append(" ".join(words))
    texts += [None, "", "   ", "one", "ONE", "two words", "<|endoftext|> it's 3.5!", "ÄÖ\x1cß  é漢",
              " ".join(pick.choice(WORDS) for _ in range(40_000)), "ab" * 90, "b" * 49, "ab" * 30]
    return spark.createDataFrame([(i, t, "r", "k") for i, t in enumerate(texts)], DOCS)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], DOCS)


def texts_of(docs) -> dict[int, str]:
    return {r.doc_id: r.text or "" for r in docs.select("doc_id", "text").collect()}


def test_token_counts_equal_whole_encoding(docs, empty):
    tool = tokenization.encoder()
    whole = {i: len(tool.tokenizer.encode(t, add_special_tokens=False).ids)
             for i, t in texts_of(docs).items()}
    counted = {r.doc_id: r for r in tokenization.count_tokens(docs).collect()}
    assert {i: r.n_tokens for i, r in counted.items()} == whole
    assert all(r.over_limit == (r.n_tokens > 1024) for r in counted.values())
    assert tokenization.count_tokens(empty).count() == 0


def test_parts_and_spliced_chunks_equal_whole_encoding():
    tool, pick = tokenization.encoder(), random.Random(5)
    pieces = ["a", "B", "é", "9", "²", " ", "  ", "\n", "\x1c", "\xa0", "'s", "'", "!", "_", "漢",
              "<|endoftext|>", "<|", "the ", "́", "👍"]
    for _ in range(1500):
        text = "".join(pick.choice(pieces) for _ in range(pick.randint(0, 80)))
        ids = tool.tokenizer.encode(text, add_special_tokens=False).ids
        assert np.frombuffer(next(tool.packed_ids([text])), "<u4").tolist() == ids
        assert tool.count(text, chunk=16, overlap=4) == len(ids)


def test_packing_is_gapless_complete_and_tight(docs, empty):
    packed = packing.pack(docs, capacity=64, with_ids=True)
    rows = packed.toPandas().sort_values(["sequence_id", "offset"])
    by_sequence = rows.groupby("sequence_id")["length"]
    assert (rows["offset"] == by_sequence.cumsum() - rows["length"]).all()
    assert by_sequence.sum().max() <= 64
    assert by_sequence.ngroups <= -(-rows["length"].sum() // 64) + 1
    tool = tokenization.encoder()
    for doc_id, text in texts_of(docs).items():
        mine = rows[rows["doc_id"] == doc_id].sort_values("piece")
        ids = np.frombuffer(b"".join(mine["ids"]), "<u4").tolist()
        assert ids == tool.tokenizer.encode(text, add_special_tokens=False).ids + [0]
    joined = packing.sequences(packed).collect()
    assert sum(len(r.ids) for r in joined) == 4 * rows["length"].sum()
    assert packing.pack(empty).count() == 0


def test_fullest_combination_matches_trying_all():
    pick = random.Random(2)
    for _ in range(200):
        capacity = pick.randint(5, 30)
        lengths = {pick.randint(1, capacity): pick.randint(1, 3) for _ in range(4)}
        items = [n for n, count in lengths.items() for _ in range(count)]
        longest = max(items)
        items.remove(longest)
        sums = [longest + sum(c) for k in range(len(items) + 1)
                for c in itertools.combinations(items, k)]
        found = packing.fullest(lengths, capacity)
        assert all(lengths[n] >= count for n, count in found.items())
        assert sum(n * c for n, c in found.items()) == max(s for s in sums if s <= capacity)


def test_template_leaks(spark, empty):
    item = ("If Anna buys 12 apples for 30 cents each and sells Anna half of the 12 apples again "
            "to her friend Bob how much is left")
    other = item.replace("Anna", "Mary").replace("12", "17").replace("Bob", "Tom")
    benchmark = spark.createDataFrame([(1, item), (2, None), (3, "short")], "item_id long, text string")
    docs = spark.createDataFrame(
        [(1, f"before. {item} after"), (2, f"before {other}"), (3, other.replace("Mary", "Lena", 1)),
         (4, None), (5, ""), (6, "an ordinary text about apples and friends that nobody asks of")],
        "doc_id long, text string")
    found = {r.doc_id: r.unchanged for r in
             decontamination.benchmark_leaks(docs, benchmark).collect()}
    assert found == {1: True, 2: False}
    assert decontamination.benchmark_leaks(empty, benchmark).count() == 0


def test_leaks_with_one_of_two_equal_values_changed(spark):
    short = "we gave 12 red apples to each child and then 12 more to the old teacher"
    long = f"{short} who thanked us and put all of them into a large basket near the door"
    benchmark = spark.createDataFrame([(1, short), (2, long)], "item_id long, text string")
    docs = spark.createDataFrame(
        [(1, short.replace("12", "15", 1)), (2, long.replace("12", "15", 1).replace("12", "16")),
         (3, short.replace("12", "15", 1).replace("12", "16"))], "doc_id long, text string")
    found = {(r.doc_id, r.item_id): r.unchanged for r in
             decontamination.benchmark_leaks(docs, benchmark).collect()}
    assert (1, 1) in found and (2, 2) in found and not any(found.values())
    assert not any(doc_id == 3 for doc_id, _ in found)


def test_leaks_of_short_items_are_found_at_every_position(spark):
    items = ["which river flows through most of the old towns", "which river flows through most of them",
             "how many legs has a spider", "Who wrote Hamlet", "4 + 4"]
    benchmark = spark.createDataFrame(list(enumerate(items)), "item_id long, text string")
    docs = spark.createDataFrame(
        [(10 * before + i, f"{'so ' * before}{item}{' and' * 9}")
         for before in range(5) for i, item in enumerate(items)]
        + [(90, "how many legs has a"), (91, "Who wrote Faust"), (92, items[2])],
        "doc_id long, text string")
    found = {(r.doc_id, r.item_id) for r in decontamination.benchmark_leaks(docs, benchmark).collect()}
    assert found == {(10 * before + i, i) for before in range(5) for i in range(4)} | {(92, 2)}


def test_conversations_read_back(spark):
    rows = [(1, 0, "user", "<|end|> <\\| <"), (1, 1, "assistant", "|> \\### a <|next|>"),
            (1, 2, "assistant", "again"), (1, 2, "assistant", "again"), (1, 3, None, None),
            (2, None, "<|start|>", ""), (None, 0, "assistant", "x")]
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    read = {r.conv_id: r for r in chat_format.format_conversations(turns).select(
        "conv_id", "formatted", chat_format.read_turns(F.col("formatted")).alias("turns"),
        chat_format.trained_texts(F.col("segments")).alias("trained")).collect()}
    for conv_id, row in read.items():
        expected = [(r or "", t or "") for c, _, r, t in rows if c == conv_id]
        assert [tuple(t) for t in row.turns] == expected
        assert row.trained == [t for r, t in expected if r == "assistant"]
    assert read[1].formatted.count(chat_format.START) == 3
    assert chat_format.conversation_digests(turns.limit(0)).count() == 0


def test_url_rules_and_reputation(spark):
    urls = ["http://A.example.NET/en/x?q", "https://b.net/", "http://b.net", "x", None,
            "http://example.com/de/", "http://notexample.com/de/", "http://bad.org/a",
            "http://good.org/a"]
    urls += ["http://bad.org/a"] * 40 + ["http://good.org/a"] * 40
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")
    outcomes = pages.select("page_id", F.when(F.col("url").contains("bad"), 0).when(
        F.col("url").contains("good"), 1).alias("good"))
    rules = [("block", "net/"), ("allow", "example.net/en/"), ("block", "example.com/de/")]
    got = {r.page_id: r for r in host_reputation.judge_urls(pages, outcomes, rules).collect()}
    assert len(got) == len(urls)
    assert (got[0].host, got[0].path, got[0].rule) == ("a.example.net", "/en/x", "example.net/en/")
    assert [got[i].rule for i in range(1, 7)] == ["net/", None, None, None, "example.com/de/", None]
    assert (got[7].verdict, got[8].verdict) == ("block", "allow")
    assert host_reputation.judge_urls(pages.limit(0), outcomes, rules).count() == 0


def brute_repeats(texts: dict[int, str]) -> dict[int, tuple]:
    first, out, size = {}, {}, repeated_text.LENGTH
    raw = {i: t.encode() for i, t in sorted(texts.items())}
    for i, t in raw.items():
        for k in range(len(t) - size + 1):
            first.setdefault(t[k:k + size], i)
    for i, t in raw.items():
        gone = bytearray(len(t))
        for k in range(len(t) - size + 1):
            if first[t[k:k + size]] < i:
                gone[k:k + size] = b"\1" * size
        kept = bytes(b for b, g in zip(t, gone) if not g)
        out[i] = (len(t), sum(gone), len(re.findall(b"\1+", gone)), hashlib.sha256(kept).hexdigest())
    return out


def test_repeated_text_matches_brute_force(docs, empty, monkeypatch):
    expected = brute_repeats(texts_of(docs))
    assert {r[0]: tuple(r[1:]) for r in repeated_text.remove_repeats(docs).collect()} == expected
    monkeypatch.setattr(repeated_text, "GROUP_BYTES", 20_000)
    monkeypatch.setattr(repeated_text, "BUCKET_BYTES", 50_000)
    assert {r[0]: tuple(r[1:]) for r in repeated_text.remove_repeats(docs).collect()} == expected
    assert repeated_text.remove_repeats(empty).count() == 0


def test_repeats_in_rows_that_share_an_id(spark):
    passage = "a passage that is long enough to count as one that repeats, word for word"
    rows = [(1, passage), (2, f"{passage} and more"), (2, passage), (2, f"so {passage}"), (2, passage),
            (2, None), (None, passage), (3, "x" * 60), (3, "x" * 60)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    got = sorted((r.doc_id or 0, r.n_bytes, r.n_removed) for r in
                 repeated_text.remove_repeats(docs).collect())
    n = len(passage)
    assert got == sorted([(1, n, 0), (2, n + 9, n), (2, n, n), (2, n + 3, n), (2, n, n), (2, 0, 0),
                          (0, n, 0), (3, 60, 0), (3, 60, 0)])


def brute_groups(texts: dict[int, str], words: int, percent: int) -> dict[int, tuple[int, int]]:
    sets, group = {}, {i: i for i in texts}
    for i, text in texts.items():
        w = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text))
        n = max(len(w) - words + 1, min(len(w), 1))
        sets[i] = {tuple(w[k:k + words]) for k in range(n)}
    for a, b in itertools.combinations(sorted(texts), 2):
        shared = len(sets[a] & sets[b])
        if shared and 100 * shared >= percent * len(sets[a] | sets[b]):
            low, high = sorted((group[a], group[b]))
            group = {i: low if g == high else g for i, g in group.items()}
    return {i: (len(sets[i]), group[i]) for i in texts}


@pytest.mark.parametrize("task_shingles", [4_000_000, 200])
def test_near_duplicates_match_brute_force(docs, task_shingles):
    found = near_duplicates.near_duplicates(docs, 3, 85, task_shingles).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in found} == brute_groups(
        texts_of(docs), 3, 85)
    assert all(r.kept == (r.doc_id == r.component_id) for r in found)


@pytest.mark.parametrize("percent", [75, 80, 85])
def test_all_signatures_within_the_accepted_distance_meet(spark, percent):
    length, chunks = near_duplicates.chunk_layout(percent / 100)
    size = length * chunks
    errors = near_duplicates.most_errors(percent / 100, size)
    rng = np.random.default_rng(percent)
    spread = np.arange(size).reshape(chunks, -1).T.ravel()[:errors]  # over all chunks evenly
    rows = []
    for pair in range(200):
        mark = rng.integers(0, 2**16, size, dtype=np.uint16)
        other = mark.copy()
        other[spread if pair == 0 else rng.choice(size, errors, replace=False)] ^= 1
        rows += [(2 * pair, bytearray(mark.tobytes())), (2 * pair + 1, bytearray(other.tobytes()))]
    signed = spark.createDataFrame(rows, "id long, signature binary")
    found = near_duplicates.candidate_edges(signed, length, chunks).collect()
    assert {(r.a, r.b) for r in found} == {(2 * pair, 2 * pair + 1) for pair in range(200)}


def test_filed_signatures_are_shuffled_once(spark, capsys):
    length, chunks = near_duplicates.chunk_layout(0.85)
    signed = spark.createDataFrame([(i, bytes(2 * length * chunks)) for i in range(3)],
                                   "id long, signature binary")
    edges = near_duplicates.candidate_edges(signed, length, chunks)
    assert sorted(map(tuple, edges.collect())) == [(0, 1), (0, 2)]
    edges.explain()
    plan = capsys.readouterr().out.split("Initial Plan")[1].splitlines()
    # The minimum per key is taken after the shuffle that the join uses, not before one of its own.
    by_key = [line for line in plan if "hashpartitioning(key" in line]
    assert by_key and all("REPARTITION_BY_COL" in line for line in by_key)


def test_near_duplicates_of_nothing(empty):
    assert near_duplicates.near_duplicates(empty).count() == 0


def test_components_of_a_long_path(spark):
    edges = spark.createDataFrame([(i, i + 1) for i in range(60)] + [(100, 100), (203, 201)],
                                  "a long, b long")
    found = {r.id: r.component for r in components.connected_components(edges).collect()}
    assert found == {i: 0 for i in range(61)} | {201: 201, 203: 201}


def test_toxicity_on_held_out_texts(spark, empty):
    pick = random.Random(8)
    rows = []
    for i in range(900):
        words = [pick.choice(WORDS).replace("w", "word") for _ in range(40)]
        if i % 5 == 0:
            words[pick.randrange(40)] = pick.choice(["grumblefoo", "snarlbar"])
        rows.append((i, " ".join(re.sub(r"\d", lambda m: "abcdefghij"[int(m[0])], w) for w in words),
                     int(i % 5 == 0)))
    table = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    labels = table.select("doc_id", "toxic")
    scored = {r.doc_id: r for r in toxicity.score_documents(
        table.drop("toxic").unionByName(spark.createDataFrame([(-1, None), (-2, "")],
                                                              "doc_id long, text string")),
        labels).collect()}
    assert len(scored) == 902 and all(0 <= r.score <= 1 for r in scored.values())
    held = [(i, toxic) for i, _, toxic in rows if scored[i].held_out]
    assert sum(scored[i].predicted == toxic for i, toxic in held) >= 0.97 * len(held)
    assert scored[-1].predicted == scored[-2].predicted == 0
    assert toxicity.score_documents(empty, labels.limit(0)).count() == 0


def test_nearest_vectors(spark):
    rng = np.random.default_rng(4)
    rows = [(i, v.tolist()) for i, v in enumerate(rng.standard_normal((600, 12)).astype("f4"))]
    rows += [(600, rows[40][1]), (601, rows[40][1])]
    odd = [(700, None), (720, [0.0] * 12), (740, [float("nan")] * 12), (760, [])]
    table = spark.createDataFrame(rows + odd, "vec_id long, embedding array<float>")
    found = vector_search.nearest(table, F.col("vec_id") % 20 == 0, k=10).toPandas()
    vectors = np.array([v for _, v in rows])
    hits = total = 0
    for query_id, group in found.groupby("query_id"):
        scores = vectors @ vectors[query_id]
        scores[query_id] = -np.inf
        best = np.lexsort((np.arange(len(rows)), -scores))[:10]
        group = group.sort_values("rank")
        assert np.allclose(group["score"], scores[group["vec_id"]])
        hits, total = hits + len(set(best) & set(group["vec_id"])), total + 10
    assert total == 31 * 10 and hits >= 0.9 * total
    assert vector_search.nearest(table.limit(0), F.col("vec_id") == 0).count() == 0


def test_nearest_vectors_with_repeated_ids_and_one_common_vector(spark, monkeypatch):
    """Groups are split on both sides, and ties go to the smaller ids."""
    monkeypatch.setattr(vector_search, "GROUP_ROWS", 16)
    rows = [(i, [1.0, 2.0]) for i in range(100)] + [(0, [1.0, 2.0]), (20, [0.5, 0.0])]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    found = vector_search.nearest(table, F.col("vec_id") == 40, k=5).orderBy("rank").collect()
    assert [r.vec_id for r in found] == [0, 0, 1, 2, 3] and {r.score for r in found} == {5.0}
    few = vector_search.nearest(table.where("vec_id < 3"), F.col("vec_id") == 0, k=5)
    assert [r.vec_id for r in few.orderBy("rank").collect()] == [1, 2]


def test_nearest_vectors_leave_out_those_of_another_length(spark):
    rows = [(i, [1.0, float(i)]) for i in range(5)] + [(9, [50.0, 50.0, 50.0]), (10, [70.0])]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    found = vector_search.nearest(table, F.col("vec_id").isin(1, 9), k=2).orderBy("rank").collect()
    assert [tuple(r) for r in found] == [(1, 1, 4, 5.0), (1, 2, 3, 4.0)]


def test_nearest_vectors_of_clusters_are_never_too_few(spark, monkeypatch):
    """Some queries have their neighbours in lists that they do not visit."""
    monkeypatch.setattr(vector_search, "VECTORS_A_LIST", 300)
    rng = np.random.default_rng(5)
    centres = rng.standard_normal((12, 16))
    vectors = centres[rng.integers(0, 12, 3000)] + 0.6 * rng.standard_normal((3000, 16))
    vectors /= np.linalg.norm(vectors, axis=1)[:, None]
    table = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(vectors)],
                                  "vec_id long, embedding array<double>")
    found = vector_search.nearest(table, F.col("vec_id") % 3 == 0).toPandas()
    assert not found.duplicated(["query_id", "rank"]).any()
    sizes = found.groupby("query_id").size()
    assert len(sizes) == 1000 and set(sizes) == {20}


def test_sample_by_hash_ignores_repeats_and_partitioning(spark):
    rows = spark.range(1000).selectExpr("if(id < 600, 7, id) as id")
    sample = {r.id for r in sampling.sample_by_hash(rows, F.col("id"), 50).collect()}
    again = sampling.sample_by_hash(rows.repartition(5), F.col("id"), 50).collect()
    assert len(sample) == 50 == len(again) and sample == {r.id for r in again}
    assert sampling.sample_by_hash(rows.limit(0), F.col("id"), 50).count() == 0


def test_secrets(spark, docs, empty):
    pick, alphabet = random.Random(6), "ABCDEFGHIJKLMabcdefghijklmnopq0123456789"
    names = "ordinary identifier customer address total amount name of the next order item".split()
    samples = [("_".join(pick.choice(names) for _ in range(3)), False) for _ in range(300)]
    samples += [("".join(pick.choice(alphabet) for _ in range(30)), True) for _ in range(300)]
    ratios = secret_scan.likelihood_ratios(
        spark.createDataFrame(samples, "string string, is_random boolean"))
    drawn = "q7Zt0LmX93bVw2RkPfU8sYhD41nJcEaG"
    text = f'é Api_Key = "abc123" token: x AKIA{"A1" * 8} {"0af3" * 6} {drawn} ordinary_identifier_name'
    kinds = [(k, text[a:b]) for k, a, b in secret_scan.find_spans(text, ratios)]
    assert kinds == [("assign", 'Api_Key = "abc123'), ("access", "AKIA" + "A1" * 8),
                     ("hex", "0af3" * 6), ("random", drawn)]
    letters = "".join(pick.choice(alphabet[:30]) for _ in range(16))
    assert [k for k, *_ in secret_scan.find_spans(f"see {letters} here", ratios)] == ["random"]
    for name in ("getUserAccountByIdentifier", "/usr/local/share/applications", "_" * 30):
        assert secret_scan.find_spans(f"see {name} here", ratios) == []
    table = spark.createDataFrame([(1, text), (2, None), (3, "")], "doc_id long, text string")
    hidden = {r[0]: r[1] for r in table.select(
        "doc_id", secret_scan.masked(F.col("text"), ratios)).collect()}
    assert hidden[2] is None and hidden[3] == ""
    assert hidden[1] == 'é [secret]" token: x [secret] [secret] [secret] ordinary_identifier_name'
    assert secret_scan.scan_documents(empty).count() == 0


def test_memory_of_shingling_does_not_grow_with_the_number_of_texts():
    def peak(count):
        texts = [f"{i} " + "some words " * 400 for i in range(count)]
        tracemalloc.start()
        try:
            sets = sum(len(s) > 0 for s in near_duplicates.shingle_sets(texts, 5))
            return sets, tracemalloc.get_traced_memory()[1]
        finally:
            tracemalloc.stop()

    peak(100)  # tables that stay are made once
    (few, low), (many, high) = peak(1_000), peak(8_000)
    assert (few, many) == (1_000, 8_000)
    assert high < 1.2 * low


def test_sampled_strings_are_written_before_they_are_counted(docs, capsys):
    """Two Python steps in one task would keep two Python workers for each core."""
    secret_scan.labelled_strings(docs).explain()
    plan = capsys.readouterr().out
    assert "parquet" in plan.lower() and "MapInPandas" not in plan


def test_memory_of_encoding_does_not_grow_with_the_number_of_words():
    def texts():
        letters = itertools.product("abcdefghijklmnopqrstuvwxyz", repeat=4)
        for words in itertools.batched(("".join(w) for w in letters), 1_000):
            yield " ".join(w + "q" for w in words) + " " + " ".join(w + "z" for w in words)

    tool = tokenization.Encoder(tokenization.tokenizer_path())
    tracemalloc.start()
    try:
        assert sum(len(ids) > 4_000 for ids in tool.packed_ids(texts())) == 457
        assert tracemalloc.get_traced_memory()[0] < 90e6
    finally:
        tracemalloc.stop()


def test_words_return_from_the_older_cache(monkeypatch):
    monkeypatch.setattr(tokenization, "CACHED_PARTS", 20)
    tool, pick = tokenization.Encoder(tokenization.tokenizer_path()), random.Random(8)
    texts = [" ".join(pick.choice("abcdefgh") * pick.randint(1, 9) for _ in range(5))
             for _ in range(1_000)]
    for text, ids in zip(texts, tool.packed_ids(texts), strict=True):
        whole = tool.tokenizer.encode(text, add_special_tokens=False).ids
        assert np.frombuffer(ids, "<u4").tolist() == whole
    assert tool.older
