"""Benchmark leaks: what counts as one and what does not, and a plain search.

All items and documents here are made up for the tests.
"""

from __future__ import annotations

import random

import pytest

from enrolytics.llm import decontamination
from enrolytics.llm.decontamination import benchmark_leaks


def leaks(spark, items, docs):
    found = benchmark_leaks(
        spark.createDataFrame(list(enumerate(docs)), "doc_id long, text string"),
        spark.createDataFrame(list(enumerate(items)), "item_id long, text string"))
    return {(r.doc_id, r.item_id): r.unchanged for r in found.collect()}


SALE = ("If Anna buys 1,200 apples for 3.50 dollars each and sells half of the apples to her friend Bob, "
        "how much money does Anna have left after paying the market fee")


def test_arithmetic_is_found_as_it_stands(spark):
    items = [f"What is {n} + 45 * 3 - 7 / 2 + 18 ?" for n in range(12, 40)]
    docs = [f"Homework. {items[5]} Think.", "What is 99 + 45 * 3 - 7 / 2 + 18 ?", "What is 12 + 1 ?"]
    assert leaks(spark, items, docs) == {(0, 5): True}


def test_values_may_change_their_number_of_words(spark):
    docs = [SALE.replace("1,200", "950").replace("3.50", "7"),
            SALE.replace("Anna", "Mary Ann").replace("Bob", "Tom Lee"),
            SALE.replace("1,200", "1,300,000")]
    assert leaks(spark, [SALE], docs) == {(0, 0): False, (1, 0): False, (2, 0): False}


def test_letter_case_does_not_hide_a_leak(spark):
    docs = [f"so it is. {text} and so on" for text in (SALE.upper(), SALE.title(), SALE.lower())]
    docs += [" ".join(["THE LONG ROAD HOME"] * 20_000)]
    assert leaks(spark, [SALE], docs) == {(i, 0): True for i in range(3)}


def test_a_shared_instruction_is_no_leak(spark):
    pick = random.Random(1)
    word = lambda: "".join(pick.choice("bcdfgklmnprst") + pick.choice("aeiou") for _ in range(3))
    told = "read the passage below with care and then choose the best answer from the four options given"
    items = [f"{told} {' '.join(word() for _ in range(15))}" for _ in range(60)]
    docs = [f"{told} {' '.join(word() for _ in range(15))}" for _ in range(60)] + [f"see {items[7]}"]
    assert leaks(spark, items, docs) == {(60, 7): True}
    # An item inside another has no window of its own, so it has to appear whole.
    found = leaks(spark, [told, f"{told} {items[0]}"], [f"now {told}", told.replace("passage", "letter")])
    assert found == {(0, 0): True}


def test_items_that_differ_in_values_only_are_reported_once(spark):
    items = [SALE.replace("1,200", str(n)) for n in range(50)]
    assert leaks(spark, items, [items[30], items[0]]) == {(0, 0): False, (1, 0): True}


def plain_leaks(items, docs):
    """Lower-case words and numbers only: compare every item with every document
    at every alignment."""
    def windows(words):
        out = {}
        for at in range(len(words) - 7):
            window = words[at:at + 8]
            template = tuple("0" if w.isdigit() else w for w in window)
            out[at] = template if sum(t != "0" for t in template) >= 3 else tuple(window)
        return out

    of = {i: windows(text.split()) for i, text in enumerate(items)}
    first = {tuple(w.values()): i for i, w in reversed(of.items())}
    of = {i: w for i, w in of.items() if first[tuple(w.values())] == i}
    found = set()
    for d, doc in enumerate(docs):
        words, theirs = doc.split(), windows(doc.split())
        for i, mine in of.items():
            others = {w for j, o in of.items() if j != i for w in o.values()}
            own_total = sum(w not in others for w in mine.values())
            for shift in range(-len(mine), len(theirs) + 1):
                at = [a for a, w in mine.items() if theirs.get(a + shift) == w]
                item = items[i].split()
                pairs = {(item[a + k], words[a + shift + k]) for a in at for k in range(8)}
                changed = {p for p in pairs if p[0] != p[1]}
                if len({p[0] for p in changed}) < len(changed):
                    at = [a for a in at if item[a:a + 8] == words[a + shift:a + shift + 8]]
                own = sum(mine[a] not in others for a in at)
                if len(at) >= min(6, len(mine)) and (
                        own >= min(6, own_total) if own_total else len(at) == len(mine)):
                    found.add((d, i))
    return found


@pytest.mark.parametrize("seed", [1, 2])
def test_leaks_equal_a_plain_search(spark, seed):
    pick = random.Random(seed)
    word = lambda: pick.choice(["red", "green", "blue", "old", "new", "1", "2", "34", "56"])
    items = [" ".join(word() for _ in range(pick.randrange(8, 26))) for _ in range(25)]
    items += [" ".join(items[0].split()[:12]), items[1].replace("34", "7")]
    docs = []
    for _ in range(60):
        words = pick.choice(items).split()[pick.randrange(3):]
        for _ in range(pick.randrange(3)):
            words[pick.randrange(len(words))] = word()
        docs.append(" ".join([word() for _ in range(pick.randrange(9))] + words + [word()]))
    found = set(leaks(spark, items, docs))
    assert found == plain_leaks(items, docs) and len(found) > 10


def test_only_windows_of_items_are_joined(spark):
    pick = random.Random(2)
    filler = " ".join("".join(pick.choices("bcdfgklmnprstaeiou", k=7)) for _ in range(5_000))
    found = benchmark_leaks(
        spark.createDataFrame([(1, f"{filler} {SALE}")], "doc_id long, text string"),
        spark.createDataFrame([(1, SALE)], "item_id long, text string"))
    assert [(r.doc_id, r.item_id, r.unchanged) for r in found.collect()] == [(1, 1, True)]
    # The join reads written windows and cuts no text into new ones.
    assert "Generate" not in found._jdf.queryExecution().executedPlan().toString()
    assert sum(spark.read.parquet(file).count() for file in found.inputFiles()) < 500


@pytest.mark.parametrize("broadcast_rows", [0, decontamination.BROADCAST_ROWS])
def test_leaks_in_odd_rows_for_few_and_many_items(spark, monkeypatch, broadcast_rows):
    monkeypatch.setattr(decontamination, "BROADCAST_ROWS", broadcast_rows)
    short = "how many legs has a spider"
    docs = [(1, SALE), (1, SALE), (1, f"so {short}"), (2, None), (None, SALE), (3, ""),
            (4, SALE.replace("1,200", "950")), (5, SALE.upper())]
    items = [(1, SALE), (1, SALE), (2, short), (3, None), (None, SALE), (4, "")]
    found = benchmark_leaks(spark.createDataFrame(docs, "doc_id long, text string"),
                            spark.createDataFrame(items, "item_id long, text string"))
    assert sorted((r.doc_id, r.item_id, r.unchanged) for r in found.collect()) == [
        (1, 1, True), (1, 2, True), (4, 1, False), (5, 1, True)]
