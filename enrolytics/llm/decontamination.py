"""Benchmark passages in training documents, also with changed numbers and names.

Texts become templates: a number with its separators, a run of capitalised
words and a unit each turn into one typed placeholder. Documents are joined with
benchmark items on hashes of template windows and then aligned with them. A leak
is reported where each value of the item stays or is replaced by a single other
value throughout the passage; where values are replaced inconsistently, the
unchanged windows alone decide.

* Windows of hardly any ordinary words are compared word for word, so arithmetic
  is found as it stands but one sum is not taken for another.
* Windows that several items share, such as a common instruction, are no
  evidence for any of them: an item's own windows have to be there. An item
  without any of its own has to appear whole.
* Capitals are not taken for names where most words have them: such passages
  are searched in lower case too.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .storage import write_once

WINDOW = 8
# Windows with fewer ordinary words than this are compared word for word.
LEAST_WORDS = 3
# Windows that have to match at one alignment; all of them for shorter items.
LEAST_WINDOWS = 6
# Item windows are sent to every task up to this many rows (16 bytes each).
BROADCAST_ROWS = 1_000_000

# Repetitions are bounded, as long ones would exhaust the stack of the matcher.
NUMBER = r"[0-9]++(?:[.,][0-9]++){0,9}"
NAMES = r"\p{Lu}[\p{L}\p{M}]*+(?:[ '’-]\p{Lu}[\p{L}\p{M}]*+){0,5}"
TOKEN = rf"{NUMBER}|{NAMES}|[\p{{L}}\p{{M}}]++"
# Three or more capitalised words with at most two short other words between them.
CAPITALS = (r"(?:\p{Lu}[\p{L}\p{M}]*+[^\p{L}]++(?:\p{Ll}{1,4}+[^\p{L}]++){0,2}){3,40}"
            r"(?:\p{Lu}[\p{L}\p{M}]*+)?")
UNITS = ("mm", "cm", "km", "kg", "mg", "ml", "metres", "meters", "kilometres", "kilometers",
         "miles", "feet", "inches", "grams", "kilograms", "pounds", "litres", "liters", "seconds",
         "minutes", "hours", "days", "weeks", "months", "years", "percent", "dollars", "euros",
         "cents", "degrees")
NUMBER_SLOT, NAME_SLOT, UNIT_SLOT = -1, -2, -3


def _matches(text: Column, pattern: str) -> Column:
    return F.regexp_extract_all(text, F.lit(pattern), F.lit(0))


def template_word(token: Column) -> Column:
    """The placeholder for a number, a run of names or a unit; else a hash."""
    first = F.substring(token, 1, 1)
    return (F.when(first.between("0", "9"), F.lit(NUMBER_SLOT))
            .when(F.lower(first) != first, F.lit(NAME_SLOT))
            .when(token.isin(*UNITS), F.lit(UNIT_SLOT)).otherwise(F.xxhash64(token)))


def _windows(sizes: list[int], fields: tuple[str, ...]) -> Column:
    """The ``fields`` of every template window of the tokens ``w``, of every run of words
    with one of the smaller ``sizes``, and of the whole text where it is too short
    for either; structs if there are several. ``coarse`` is the hash of the template and
    ``hash`` that of the words where the template says too little."""

    def struct(at: Column, coarse: Column, fine: Column, words: Column) -> Column:
        values = {"at": at, "coarse": coarse, "hash": fine, "words": words}
        if len(fields) == 1:
            return values[fields[0]]
        return F.struct(*(values[f].alias(f) for f in fields))

    def window(at: Column, size: int) -> Column:
        exact, words = F.xxhash64(F.slice("v", at + 1, size)), F.slice("w", at + 1, size)
        if size < WINDOW:
            return struct(at, exact, exact, words)
        template = F.slice("t", at + 1, size)
        ordinary = template
        for slot in (NUMBER_SLOT, NAME_SLOT, UNIT_SLOT):
            ordinary = F.array_remove(ordinary, slot)
        return struct(at, F.xxhash64(template), F.when(
            F.size(ordinary) >= LEAST_WORDS, F.xxhash64(template)).otherwise(exact), words)

    def windows(size: int) -> Column:
        last = F.size("w") - size
        return F.when(last >= 0, F.transform(F.sequence(F.lit(0), last), lambda i: window(i, size)))

    whole = F.xxhash64(F.lit("whole"), F.transform("w", _word_hash))
    tiny = F.when(F.size("w").between(1, LEAST_WORDS - 1),
                  F.array(struct(F.lit(0), whole, whole, F.col("w"))))
    return F.flatten(F.array_compact(F.array(tiny, *(windows(s) for s in [WINDOW, *sizes]))))


def _word_hash(word: Column) -> Column:
    return F.xxhash64(F.lower(word))


def template_windows(texts: DataFrame, keys: list[str], sizes: list[int],
                     *fields: str) -> DataFrame:
    """``keys`` with the ``fields`` of each window of ``text``: its position ``at``,
    its hashes ``coarse`` and ``hash``, and its ``words``."""
    tokens = texts.select(*keys, _matches(F.col("text"), TOKEN).alias("w"))
    hashed = tokens.select(*keys, "w", F.transform("w", template_word).alias("t"),
                           F.transform("w", _word_hash).alias("v"))
    windows = _windows(sizes, fields)
    return hashed.select(*keys, F.inline(windows) if len(fields) > 1 else
                         F.explode(windows).alias(fields[0]))


def _item_windows(benchmark: DataFrame) -> DataFrame:
    """All windows of the items, in their own and in lower case (``lower``), each
    with ``own``, whether no other item has it.

    Items with equal templates count as one, under the smallest id.
    """
    texts = benchmark.where("item_id is not null and text is not null").select(
        "item_id", "text").distinct()
    size = F.size(_matches(F.col("text"), TOKEN))
    cases = texts.select("item_id", F.explode(F.array(
        F.struct(F.lit(False).alias("lower"), "text"),
        F.struct(F.lit(True).alias("lower"), F.lower("text").alias("text")))).alias("c")).select(
        "item_id", "c.*").withColumn("size", size)
    keys = ["item_id", "lower"]
    short = cases.where(F.col("size").between(LEAST_WORDS, WINDOW - 1))
    sizes = sorted(r[0] for r in short.select("size").distinct().collect())
    windows = write_once(template_windows(
        cases, [*keys, "size"], sizes, "at", "coarse", "hash", "words").where(
        F.size("words") == F.least("size", F.lit(WINDOW))).drop("size"), "item_windows")
    templates = windows.where("not lower").groupBy("item_id").agg(
        F.xxhash64(F.sort_array(F.collect_list(F.struct("at", "hash")))).alias("template"))
    kept = templates.groupBy("template").agg(F.min("item_id").alias("item_id")).select("item_id")
    windows = windows.join(kept, "item_id")
    holders = windows.groupBy("hash").agg(F.count_distinct("item_id").alias("holders"))
    return write_once(windows.join(holders, "hash"), "items")


def _anchors(items: DataFrame) -> DataFrame:
    """The windows that make a document worth aligning with an item: its own, or
    the rarest one of an item that has none."""
    rarest = items.groupBy("item_id").agg(F.min_by("hash", F.struct("holders", "hash")).alias("hash"),
                                          F.min("holders").alias("holders"))
    chosen = items.where("holders = 1").select("hash", "item_id").unionByName(
        rarest.where("holders > 1").select("hash", "item_id"))
    return items.select("coarse", "hash", "item_id").join(chosen, ["hash", "item_id"],
                                                          "left_semi").distinct()


def _searched_texts(docs: DataFrame) -> DataFrame:
    """Each text as it is, and its passages full of capitals in lower case."""
    capitals = F.array_join(_matches(F.col("text"), CAPITALS), " ")
    texts = F.array(F.struct(F.lit(False).alias("passages"), "text"),
                    F.struct(F.lit(True).alias("passages"), F.lower(capitals).alias("text")))
    return docs.where("doc_id is not null and text is not null").select(
        "doc_id", F.inline(texts)).where("text != ''")


def _changed_slots() -> Column:
    """Pairs of an item's and a document's value that differ, without a first word
    that both have ("If Anna" and "If Mary Ann")."""

    def rest(value: Column) -> Column:
        return F.regexp_replace(value, "^[^ ]+ ", "")

    def pair(slot: Column) -> Column:
        same = F.substring_index(slot["item"], " ", 1) == F.substring_index(slot["doc"], " ", 1)
        return F.struct(F.when(same, rest(slot["item"])).otherwise(slot["item"]).alias("item"),
                        F.when(same, rest(slot["doc"])).otherwise(slot["doc"]).alias("doc"))

    slots = F.arrays_zip(F.col("item_words").alias("item"), F.col("words").alias("doc"))
    return F.transform(F.filter(slots, lambda s: F.lower(s["item"]) != F.lower(s["doc"])), pair)


def benchmark_leaks(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Pairs of ``doc_id`` and ``item_id`` where the document holds a passage of
    the item, with the number of matching windows, their share of the item's,
    and whether all numbers and names are unchanged.

    One row per pair. Of items with equal templates only the smallest id is
    reported. Items of three to seven words have to appear whole and unchanged;
    shorter ones have to be the whole document. NULL matches nothing; rows that
    share a ``doc_id`` count as one document; further columns are not used; an
    empty table gives an empty result.
    """
    items = _item_windows(benchmark)
    size = F.size("words")
    sizes = sorted(r[0] for r in items.where(size.between(LEAST_WORDS, WINDOW - 1)).select(
        size).distinct().collect())
    anchors = write_once(_anchors(items), "anchors")
    hashes = anchors.select("coarse").distinct()
    if anchors.count() <= BROADCAST_ROWS:
        anchors, hashes = F.broadcast(anchors), F.broadcast(hashes)
    # All texts are searched by one cheap hash; what follows reads only the few hits.
    hits = template_windows(_searched_texts(docs), ["doc_id"], sizes, "coarse").join(
        hashes, "coarse", "left_semi").select("doc_id").distinct()
    suspects = write_once(docs.select("doc_id", "text").join(
        write_once(hits, "hits"), "doc_id", "left_semi").distinct(), "suspects")
    # Most windows of a suspect are in no item; only the others are kept and joined.
    known = items.select("hash").distinct()
    if known.count() <= BROADCAST_ROWS:
        known = F.broadcast(known)
    found = write_once(template_windows(_searched_texts(suspects), ["doc_id", "passages"], sizes,
                                        "at", "hash", "words").join(known, "hash", "left_semi"), "found")
    pairs = write_once(found.join(anchors, "hash").select("doc_id", "item_id").distinct(), "pairs")

    item = items.select("item_id", "lower", "hash", "holders", F.col("at").alias("item_at"),
                        F.col("words").alias("item_words"))
    # At one alignment an item's windows bound the rows of a group.
    aligned = found.join(pairs, "doc_id").join(item, ["item_id", "hash"]).select(
        "doc_id", "item_id", "lower", "passages", "item_at", "holders",
        (F.col("at") - F.col("item_at")).alias("shift"), _changed_slots().alias("changed")).groupBy(
        "doc_id", "item_id", "lower", "passages", "shift").agg(
        F.collect_set(F.struct("item_at", (F.col("holders") == 1).alias("own"),
                               (F.size("changed") == 0).alias("same"))).alias("windows"),
        F.array_distinct(F.flatten(F.collect_set("changed"))).alias("changed"))
    consistent = F.size("changed") == F.size(F.array_distinct("changed.item"))
    counted = aligned.withColumn("windows", F.when(consistent, F.col("windows")).otherwise(
        F.filter("windows", lambda w: w["same"])))
    totals = items.groupBy("item_id", "lower").agg(
        F.count("*").alias("total"), F.count_if(F.col("holders") == 1).alias("total_own"))
    least = lambda total: F.least(F.lit(LEAST_WINDOWS), total)
    matching, own = F.size("windows"), F.size(F.filter("windows", lambda w: w["own"]))
    enough = (matching >= least(F.col("total"))) & F.when(
        F.col("total_own") > 0, own >= least(F.col("total_own"))).otherwise(matching == F.col("total"))
    return counted.join(totals, ["item_id", "lower"]).where(enough).groupBy("doc_id", "item_id").agg(
        F.max(matching).alias("matching_windows"),
        F.max(matching / F.col("total")).alias("item_share"),
        F.max_by(F.size("changed") == 0, F.struct(matching / F.col("total"), F.size("changed") == 0))
        .alias("unchanged"))
