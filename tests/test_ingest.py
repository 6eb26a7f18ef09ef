"""Ingestion: restartable streaming load and CSV drops bound by header."""

from __future__ import annotations

import csv
import os
import shutil
import tempfile

import pyarrow.parquet as pq
import pytest

from pyspark.errors import AnalysisException

from enrolytics import jobs
from enrolytics.plans.ingest import clean_feed, load_csv_drops
from enrolytics.sources.csv_drops import land_drops, read_drops
from enrolytics.sources.feeds import BIOMETRIC, ENROLMENT, LINE_COLUMNS, feed_schema, read_feed_table
from enrolytics.streaming.drops import ingest, read_cleaned


def _split_table(src: str, dest: str, parts: int) -> list[str]:
    table = pq.read_table(src)
    n = table.num_rows
    paths = []
    for i in range(parts):
        lo, hi = n * i // parts, n * (i + 1) // parts
        path = os.path.join(dest, f"part-{i:02d}.parquet")
        pq.write_table(table.slice(lo, hi - lo), path)
        paths.append(path)
    return paths


def _same_rows(a, b) -> bool:
    return a.exceptAll(b).isEmpty() and b.exceptAll(a).isEmpty()


def test_streaming_ingest_resumes_without_loss_or_repeats(spark, odd_dir):
    work = tempfile.mkdtemp(prefix="ingest-")
    staged, landing = os.path.join(work, "staged"), os.path.join(work, "landing")
    os.makedirs(staged)
    os.makedirs(landing)
    parts = _split_table(os.path.join(odd_dir, "biometric_feed.parquet"), staged, 3)
    target, ckpt = os.path.join(work, "table"), os.path.join(work, "ckpt")
    for p in parts[:2]:
        shutil.copy(p, os.path.join(landing, os.path.basename(p)))
    ingest(spark, BIOMETRIC, landing, target, ckpt, files_per_batch=1)
    first = spark.read.parquet(target).count()
    shutil.copy(parts[2], os.path.join(landing, os.path.basename(parts[2])))
    ingest(spark, BIOMETRIC, landing, target, ckpt, files_per_batch=1)
    ingest(spark, BIOMETRIC, landing, target, ckpt)  # nothing new: no change
    got = read_cleaned(spark, target, BIOMETRIC)
    want = clean_feed(read_feed_table(spark, odd_dir, "biometric"), BIOMETRIC)
    assert 0 < first < got.count()
    assert got.count() == want.count()
    assert _same_rows(got.select(*want.columns), want)


# Made-up drops for the test: the same rows in two shards with reordered
# columns, a padded header, a missing measure and dirty measure cells.
SHARD_A = """date,state,district,pincode,age_0_5,age_5_17,age_18_greater
01-03-2025,Alpha,North,110001,3.0,2,1
1-3-2025,Alpha,North,110001,,NA,4
"""
SHARD_B = """ age_18_greater , state,district,date,pincode,age_0_5
7,Beta,South,02-03-2025,220002,5
7,Beta,South,02-03-2025,220002,5
"""


def test_csv_drops_bind_values_by_header(spark):
    folder = tempfile.mkdtemp(prefix="drops-")
    with open(os.path.join(folder, "enrolment_drop_20250303_shard00.csv"), "w") as f:
        f.write(SHARD_A)
    with open(os.path.join(folder, "enrolment_drop_20250303_shard01.csv"), "w") as f:
        f.write(SHARD_B)
    rows = read_drops(spark, folder, ENROLMENT).orderBy("state", "age_18_greater").collect()
    assert len(rows) == 4
    a1, a2, b1, b2 = rows
    assert (a1.age_0_5, a1.age_5_17, a1.age_18_greater) == (3, 2, 1)
    assert (a2.age_0_5, a2.age_5_17, a2.age_18_greater) == (None, None, 4)
    assert (b1.state, b1.district, b1.date, b1.age_0_5, b1.age_18_greater, b1.age_5_17) == (
        "Beta", "South", "02-03-2025", 5, 7, None)
    assert b1 == b2
    assert a1.source_file.endswith("shard00.csv")


def test_csv_drops_with_a_fraction_are_rejected(spark):
    folder = tempfile.mkdtemp(prefix="fraction-")
    with open(os.path.join(folder, "enrolment_drop_a.csv"), "w") as f:
        f.write("state,date,age_0_5\nAlpha,01-03-2025,3.0\nAlpha,01-03-2025,3.5\n")
    with pytest.raises(Exception, match="not a whole number: 3.5 in .*enrolment_drop_a.csv"):
        read_drops(spark, folder, ENROLMENT).collect()


def test_csv_drops_missing_folder(spark):
    folder = tempfile.mkdtemp(prefix="nodrops-")
    with pytest.raises(AnalysisException, match="PATH_NOT_FOUND"):
        read_drops(spark, folder + "/mistyped", ENROLMENT)
    assert read_drops(spark, folder, ENROLMENT).count() == 0
    with pytest.raises(FileNotFoundError):
        read_drops(spark, folder, ENROLMENT, on_missing="error")


def test_finding_columns_of_csv_drops_scans_no_data(spark, tmp_path):
    # Made-up drops: a byte order mark, both line ends, another order, and empty files.
    (tmp_path / "2025").mkdir()
    for name, text in {"a": b"date,state\n1-3-2025,A\n", "b": b"\xef\xbb\xbfdate,state\r\n1-3-2025,B\r\n",
                       "2025/c": b" state,date\nC,1-3-2025\nD,1-3-2025", "d": b"", "e": b"\xef\xbb\xbf",
                       "f": b"date,state"}.items():
        folder, _, last = name.rpartition("/")
        (tmp_path / folder / f"enrolment_drop_{last}.csv").write_bytes(text)
    spark.sparkContext.setJobGroup("columns", "columns of drops")
    try:
        drops = read_drops(spark, str(tmp_path), ENROLMENT)
        assert not spark.sparkContext.statusTracker().getJobIdsForGroup("columns")
    finally:
        spark.sparkContext._jsc.clearJobGroup()
    assert sorted((r.date, r.state) for r in drops.collect()) == [("1-3-2025", s) for s in "ABCD"]


ODD_TEXTS = ["NA", "None", "  ", " lead", "trail ", "a,b", 'say "x"', "line\nbreak", "cr\rx",
             "back\\slash", "#c", "", "\u00e9"]


@pytest.mark.parametrize("line_end", ["\n", "\r\n"])
def test_loaded_drops_keep_text_exactly(spark, tmp_path, line_end):
    # Made-up drops in dated folders, each with its own column order.
    orders = {"enrolment/2025/03/enrolment_drop_a": ["date", " state ", "age_0_5", "district"],
              "enrolment/2025/04/enrolment_drop_b": ["district", "age_0_5", "date", "state"],
              "enrolment/2025/04/enrollment_drop_c": ["district", "age_0_5", "date", "state"],
              "biometric/2024/01/biometric_drop_a": [" station_id", "pincode", "date", "state "]}
    for name, header in orders.items():
        path = tmp_path / "drops" / f"{name}.csv"
        path.parent.mkdir(parents=True, exist_ok=True)
        with open(path, "w", newline="") as f:
            lines = csv.writer(f, lineterminator=line_end)
            lines.writerow(header)
            for i, text in enumerate(ODD_TEXTS):
                cells = {"date": "1-3-2025", "age_0_5": i, "station_id": f"{i}.0"}
                lines.writerow([cells.get(c.strip(), text) for c in header])
            lines.writerow([{"date": "31-02-2025"}.get(c.strip(), "1") for c in header])
    loaded = load_csv_drops(spark, str(tmp_path / "drops"), str(tmp_path / "activity"))
    assert loaded.columns == ["feed", *LINE_COLUMNS]
    rows = loaded.collect()
    texts = [t or None for t in ODD_TEXTS]
    enrolled = sorted((r for r in rows if r.feed == "enrolment"), key=lambda r: r.age_0_5)
    assert [(r.state, r.district) for r in enrolled] == [(t, t) for t in texts for _ in range(2)]
    updated = sorted((r for r in rows if r.feed == "biometric"), key=lambda r: r.station_id)
    assert [(r.state, r.pincode, r.age_0_5) for r in updated] == [(t, t, None) for t in texts]
    assert len(rows) == len(enrolled) + len(updated)


def test_second_spelling_counts_only_without_dated_rows(spark, tmp_path):
    for name, day in (("enrolment_drop_a", "31-02-2025"), ("enrollment_drop_b", "1-3-2025")):
        (tmp_path / f"{name}.csv").write_text(f"date,state,age_0_5\n{day},S,4\n")
    row, = load_csv_drops(spark, str(tmp_path), str(tmp_path / "activity")).collect()
    assert (row.feed, row.date.day, row.age_0_5) == ("enrolment", 1, 4)


def test_csv_drops_with_many_repeated_and_blank_columns(spark):
    # A made-up drop in a dated folder: 70 extra columns, blank and repeated
    # names, and a quoted state name with a comma and a line break.
    folder = tempfile.mkdtemp(prefix="wide-")
    os.makedirs(os.path.join(folder, "2025", "03"))
    extra = ["", ""] + [f"x{i % 40}" for i in range(70)]
    with open(os.path.join(folder, "2025", "03", "enrolment_drop_a.csv"), "w") as f:
        f.write(",".join([*extra, "state", "date", "age_0_5", "state"]) + "\n")
        f.write(",".join(["1"] * len(extra) + ['"Al,\npha"', "01-03-2025", "4", "other"]) + "\n")
    row, = read_drops(spark, folder, ENROLMENT).collect()
    assert (row.state, row.date, row.age_0_5, row.age_5_17) == ("Al,\npha", "01-03-2025", 4, None)


def test_csv_drops_stream_from_nested_folders(spark):
    work = tempfile.mkdtemp(prefix="csv-stream-")
    landing, columns = os.path.join(work, "landing"), [
        c for c in feed_schema(ENROLMENT).names if c not in ("source_file", "loaded_at")]
    values = {"date": "1-3-2025", "state": "Alpha", "age_0_5": "3"}
    for month in ("03", "04"):
        os.makedirs(os.path.join(landing, "2025", month))
        with open(os.path.join(landing, "2025", month, f"enrolment_drop_{month}.csv"), "w") as f:
            f.write(",".join(columns) + "\n" + ",".join(values.get(c, "") for c in columns) + "\n")
        ingest(spark, ENROLMENT, landing, work + "/table", work + "/ckpt", source_format="csv")
    rows = read_cleaned(spark, work + "/table", ENROLMENT).collect()
    assert [(r.state, r.age_0_5) for r in rows] == [("Alpha", 3)] * 2
    assert len({r.source_file for r in rows}) == 2


def test_ingest_job_takes_only_new_files_into_its_table(spark, odd_dir, tmp_path):
    staged, feed = tmp_path / "staged", tmp_path / "tables" / "enrolment_feed.parquet"
    staged.mkdir()
    feed.mkdir(parents=True)
    first, second = _split_table(os.path.join(odd_dir, "enrolment_feed.parquet"), str(staged), 2)
    tables, out = str(tmp_path / "tables"), str(tmp_path / "cleaned")
    shutil.copy(first, feed)
    before = jobs.ingest_enrolment_feed(spark, tables, out).count()
    shutil.copy(second, feed)
    jobs.ingest_enrolment_feed(spark, tables, out)
    got = jobs.ingest_enrolment_feed(spark, tables, out)
    assert 0 < before < got.count()
    assert _same_rows(got, clean_feed(read_feed_table(spark, odd_dir, "enrolment"), ENROLMENT))


def test_reports_on_landed_csv_drops_equal_those_on_parquet(spark, odd_dir, tmp_path):
    for feed, word in (("enrolment", "enrolment"), ("biometric", "biometric"),
                       ("demographic", "demographic")):
        rows = read_feed_table(spark, odd_dir, feed)
        rows = rows.where(f"contains(substring_index(source_file, '/', -1), '{word}')")
        rows.drop("source_file", "loaded_at").toPandas().astype(object).to_csv(
            tmp_path / f"{word}_drop_20250101_shard00.csv", index=False)
    land_drops(spark, str(tmp_path), str(tmp_path / "tables"))
    for job in (jobs.maturity_matrix, jobs.service_volumes, jobs.churn_index):
        assert _same_rows(job(spark, str(tmp_path / "tables")), job(spark, odd_dir)), job
