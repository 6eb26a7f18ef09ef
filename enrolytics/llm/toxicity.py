"""Toxicity scores from boosted trees over a few dense features of a text.

The lexicon is learned from labelled texts: words, and the five-letter stems of
words, that occur far more often in toxic ones. The features are the density of
lexicon words, how near they stand to a second person, disguised spellings,
capitals and punctuation. Trees score the features and an isotonic regression
turns scores into probabilities. Lexicon, trees and calibration are each fitted
on labelled rows of their own, so no step sees the noise an earlier one learned.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, field

import pandas as pd
import pyarrow as pa
from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.regression import IsotonicRegression, IsotonicRegressionModel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .storage import write_once

WORD = re.compile(r"[^\W\d_]+")
DISGUISED = re.compile(r"[^\W\d_]+(?:[0-9@$*]+[^\W\d_]+)+")
DISGUISE = re.compile(r"(?<=[^\W\d_])[0-9@$*]+(?=[^\W\d_])")
PLAIN = str.maketrans({"0": "o", "1": "i", "3": "e", "4": "a", "5": "s", "7": "t", "@": "a",
                       "$": "s", "*": None})
STEM = 5
SECOND_PERSON = frozenset(
    "you your yours yourself du dich dir dein deine ihr euch tu te toi ton ta tes vous votre "
    "tú ti usted ustedes vosotros".split())
NEAR_WORDS = 5
CAPITALS = b"ABCDEFGHIJKLMNOPQRSTUVWXYZ"
PUNCTUATION = b"!?.,;:\"'()*#%&$-"

FEATURES = ("lexicon_words", "lexicon_words_per_100", "lexicon_stems", "lexicon_stems_per_100",
            "distinct_terms", "near_second_person", "disguised_terms", "disguised_per_100",
            "capitals", "punctuation", "exclamations")

# Bounds on what is fitted: labelled rows in all, and terms in the lexicon.
SAMPLE_ROWS = 24_000
LEXICON_TERMS = 4_000
# A term enters the lexicon when this many toxic texts have it and its share of
# them is this many times its share of the others.
LEAST_TOXIC_TEXTS = 4
LEAST_LIFT = 20.0


@dataclass(frozen=True)
class ToxicityModel:
    """Lexicon, trees and calibration."""

    words: frozenset[str]
    trees: GBTClassificationModel | None = None
    calibration: IsotonicRegressionModel | None = None
    stems: frozenset[str] = field(default=frozenset())
    base_rate: float = 0.0


def _terms(text: str) -> set[str]:
    """Distinct words of a text, and stems of the longer ones, marked by ``~``."""
    words = set(WORD.findall(text.lower()))
    return words | {w[:STEM] + "~" for w in words if len(w) > STEM}


def learn_lexicon(labelled: DataFrame) -> tuple[frozenset[str], frozenset[str]]:
    """Words and stems that mark toxic texts; ``labelled`` has text and toxic."""

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        counts: dict[bool, Counter] = {True: Counter(), False: Counter()}
        for batch in batches:
            for text, toxic in zip(batch["text"], batch["toxic"]):
                counts[toxic == 1].update(_terms(text))
        yield pd.DataFrame([(t, counts[True][t], n) for t, n in
                            (counts[True] + counts[False]).items()],
                           columns=["term", "toxic", "n"])

    texts, toxic_texts = labelled.agg(F.count("*"), F.coalesce(F.sum("toxic"), F.lit(0))).first()
    clean_texts = texts - toxic_texts
    toxic = F.col("toxic") / F.lit(max(toxic_texts, 1))
    clean = (F.col("n") - F.col("toxic") + 0.5) / F.lit(clean_texts + 1)
    top = (labelled.mapInPandas(count, "term string, toxic long, n long").groupBy("term")
           .agg(F.sum("toxic").alias("toxic"), F.sum("n").alias("n"))
           .where((F.col("toxic") >= LEAST_TOXIC_TEXTS) & (toxic >= LEAST_LIFT * clean))
           .orderBy(F.desc("toxic"), "term").limit(LEXICON_TERMS).select("term"))
    terms = [row["term"] for row in top.collect()]
    return (frozenset(t for t in terms if not t.endswith("~")),
            frozenset(t[:-1] for t in terms if t.endswith("~")))


def text_features(text: str, words: frozenset[str], stems: frozenset[str]) -> list[float]:
    """The values of ``FEATURES`` for one text; all zero for an empty one."""
    found = WORD.findall(text.lower())
    per_100 = 100 / max(len(found), 1)
    distinct = set(found)
    word_terms = distinct & words
    stem_terms = {w for w in distinct if w[:STEM] in stems} if stems else set()
    in_words = [i for i, w in enumerate(found) if w in word_terms] if word_terms else []
    in_stems = [i for i, w in enumerate(found) if w in stem_terms] if stem_terms else []
    near = 0
    if in_words or in_stems:
        persons = [i for i, w in enumerate(found) if w in SECOND_PERSON]
        near = sum(any(abs(i - p) <= NEAR_WORDS for p in persons) for i in {*in_words, *in_stems})
    disguised = sum(bool(_terms(m.translate(PLAIN)) & words)
                    for m in DISGUISED.findall(text)) if words and DISGUISE.search(text) else 0
    raw = text.encode("utf-8", "surrogatepass")
    size = max(len(raw), 1)
    return [float(len(in_words)), len(in_words) * per_100, float(len(in_stems)),
            len(in_stems) * per_100, float(len(word_terms | stem_terms)),
            float(near), float(disguised), disguised * per_100,
            (len(raw) - len(raw.translate(None, CAPITALS))) / size,
            (len(raw) - len(raw.translate(None, PUNCTUATION))) / size, raw.count(b"!") / size]


def features(text: Column, words: frozenset[str], stems: frozenset[str]) -> Column:
    @F.arrow_udf("array<double>")
    def dense(texts: pa.Array) -> pa.Array:
        return pa.array([text_features(t.as_py(), words, stems) for t in texts],
                        pa.list_(pa.float64()))

    return array_to_vector(dense(F.coalesce(text, F.lit(""))))


def fit(docs: DataFrame, labels: DataFrame, sample_rows: int = SAMPLE_ROWS) -> ToxicityModel:
    """Fit on at most ``sample_rows`` labelled documents, chosen by hash.

    ``labels`` has doc_id and toxic (0 or 1) of the rows to learn from; rows
    with a NULL in either are ignored. Labels of one kind only, or none, give a
    model that scores every text with their rate.
    """
    chosen = labels.where("toxic is not null and doc_id is not null").select(
        "doc_id", "toxic", F.xxhash64("doc_id").alias("order")).orderBy("order").limit(sample_rows)
    part = F.pmod("order", F.lit(10))
    # The chosen labels are bounded, so they go to the documents, not the reverse.
    sample = write_once(docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
                        .join(F.broadcast(chosen), "doc_id")
                        .select("text", "toxic", part.alias("part")), "labelled")
    words, stems = learn_lexicon(sample.where("part < 5"))
    rows = write_once(sample.where("part >= 5").select(
        features(F.col("text"), words, stems).alias("features"),
        F.col("toxic").cast("double").alias("label"), "part"), "features")
    rate = sample.agg(F.coalesce(F.avg("toxic"), F.lit(0.0))).first()[0]
    kinds = rows.groupBy(F.col("part") < 8).agg(F.countDistinct("label").alias("n")).collect()
    if len(kinds) < 2 or min(row["n"] for row in kinds) < 2:
        return ToxicityModel(words, stems=stems, base_rate=rate)
    trees = GBTClassifier(maxIter=12, maxDepth=3, stepSize=0.3, seed=1,
                          predictionCol="class").fit(rows.where("part < 8"))
    margin = _margin(trees.transform(rows.where("part >= 8")))
    calibration = IsotonicRegression(featuresCol="margin").fit(margin)
    return ToxicityModel(words, trees, calibration, stems, rate)


def _margin(scored: DataFrame) -> DataFrame:
    return scored.withColumn("margin", vector_to_array("rawPrediction")[1])


def score(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """``docs`` with ``toxicity``, from 0 to 1. One row per input row; an empty
    or NULL text gets the score of a text without any of the signs. A column
    ``toxicity`` that is already there is replaced."""
    docs = docs.drop("toxicity")
    if model.trees is None:
        return docs.withColumn("toxicity", F.lit(model.base_rate))
    # The models' working columns live in a struct's place beside the row, so
    # that no column of the caller can clash with theirs.
    rows = docs.select(F.struct("*").alias("row"),
                       features(F.col("text"), model.words, model.stems).alias("features"))
    scored = model.calibration.transform(_margin(model.trees.transform(rows)))
    probability = F.greatest(F.lit(0.0), F.least(F.lit(1.0), F.col("prediction")))
    return scored.select("row.*", probability.alias("toxicity"))


def held_out(doc_id: Column) -> Column:
    """A third of the documents, by a checksum of their id, never learned from."""
    return F.crc32(doc_id.cast("string")) % 3 == 1


def score_documents(docs: DataFrame, labels: DataFrame, reject_from: float = 0.7) -> DataFrame:
    """Score every document with a model of the labels that are not held out."""
    model = fit(docs, labels.where(~held_out(F.col("doc_id"))))
    return score(docs.select("doc_id", "text"), model).select(
        "doc_id", held_out(F.col("doc_id")).alias("held_out"), F.col("toxicity").alias("score"),
        (F.col("toxicity") >= reject_from).cast("int").alias("predicted"))
