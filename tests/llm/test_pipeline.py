"""Every stage of the corpus pipeline on what the stage before kept.

The added documents and the credential in one of them are made up for the test.
"""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

import corpus_pipeline

COPY, COPIED, LEAK, SECRET, EMPTY, NO_TEXT = range(900_001, 900_007)


@pytest.fixture(scope="module")
def stages(spark, data_root, tmp_path_factory):
    """Name of each stage -> (documents before it, documents after it)."""
    source, tables = data_root / "sf0.01", tmp_path_factory.mktemp("tables")
    spark.read.parquet(str(source / "labels.parquet")).write.parquet(f"{tables}/labels.parquet")
    benchmark = spark.read.parquet(str(source / "benchmark.parquet"))
    benchmark.write.parquet(f"{tables}/benchmark.parquet")
    item = benchmark.orderBy("item_id").first()["text"]
    long = " ".join(f"word{i}" for i in range(80))
    added = [(COPY, long), (COPIED, long + " more"), (LEAK, f"Before. {item} After."),
             (SECRET, "my password = hunter2hunter2 is here"), (EMPTY, ""), (NO_TEXT, None)]
    docs = spark.read.parquet(str(source / "documents.parquet"))
    docs = docs.unionByName(spark.createDataFrame(added, "doc_id long, text string"),
                            allowMissingColumns=True).withColumn("toxicity", F.lit("the caller's own"))
    out = {}
    for name, stage in corpus_pipeline.STAGES:
        kept = corpus_pipeline.write_once(stage(spark, docs, str(tables)), name)
        out[name], docs = (docs, kept), kept
    return out


def ids(docs) -> set[int]:
    return {r.doc_id for r in docs.select("doc_id").collect()}


def test_stages_keep_rows_and_columns_as_they_were(stages):
    for name in ("toxicity", "near_duplicates", "decontamination"):
        before, after = stages[name]
        assert after.dtypes == before.dtypes
        assert after.exceptAll(before).isEmpty()
    before, after = stages["secrets"]
    assert after.dtypes == before.dtypes and after.count() == before.count()


def test_toxic_documents_go(spark, stages, data_root):
    before, after = stages["toxicity"]
    labels = spark.read.parquet(str(data_root / "sf0.01" / "labels.parquet"))
    toxic, clean = (ids(labels.where(f"toxic = {x}")) & ids(before) for x in (1, 0))
    gone = ids(before) - ids(after)
    # Some thirty toxic examples to learn from: the surer half goes, clean ones stay.
    assert len(gone & toxic) >= 0.5 * len(toxic) and len(gone & clean) <= 0.01 * len(clean)
    assert {EMPTY, NO_TEXT, LEAK} <= ids(after)


def test_one_of_each_group_of_copies_stays(stages):
    before, after = stages["near_duplicates"]
    assert COPY in ids(after) and COPIED not in ids(after)
    texts = after.where("text != ''")
    assert texts.count() == texts.select("text").distinct().count()


def test_benchmark_leaks_go(stages):
    before, after = stages["decontamination"]
    gone = ids(before) - ids(after)
    assert LEAK in gone and not gone & {COPY, SECRET, EMPTY, NO_TEXT}


def test_secrets_are_masked(stages):
    row = stages["secrets"][1].where(f"doc_id = {SECRET}").first()
    assert row.text == "my [secret] is here" and row.n_chars == len(row.text)


def test_all_documents_left_are_packed(stages):
    before, pieces = stages["packing"]
    assert ids(pieces) == ids(before)
    used = pieces.groupBy("sequence_id").agg(F.sum("length").alias("n"))
    assert used.where("n > 2048").isEmpty()
