"""The activity ledger, pincode directory, centre staffing and district segments
on small made-up feeds, with results worked out by hand or by trying everything."""

from __future__ import annotations

import datetime as dt
from itertools import product

import numpy as np
import pytest

from enrolytics.operators.clustering import with_segments
from enrolytics.plans import directory, staffing
from enrolytics.plans.segments import district_logs, district_segments
from enrolytics.sources.feeds import DEMOGRAPHIC, FEEDS, feed_schema
from enrolytics.streaming.ledger import append_counts, read_ledger, update_ledger

DAY = dt.date(2025, 3, 1)
PLACES = "date date, state string, district string, pincode string, "
ENROL = PLACES + "age_0_5 long, age_5_17 long, age_18_greater long"
BIO = PLACES + "bio_age_5_17 long, bio_age_17_ long, operator_id long, station_id long"
DEMO = PLACES + "demo_age_5_17 long, demo_age_17_ long"


def demographic_rows(spark, drop, hour, counts, state="S"):
    names = [f.name for f in feed_schema(DEMOGRAPHIC).fields]
    given = {"date": "01-03-2025", "state": state, "source_file": f"x/demographic_{drop}.csv",
             "loaded_at": dt.datetime(2025, 3, 2, hour)}
    return spark.createDataFrame([tuple({**given, "demo_age_5_17": n}.get(c) for c in names)
                                  for n in counts], feed_schema(DEMOGRAPHIC))


def test_ledger_counts_redelivered_lines_once_and_resumes(spark, tmp_path):
    source, out = str(tmp_path / "drops"), str(tmp_path / "ledger")

    def land(*args):
        demographic_rows(spark, *args).coalesce(1).write.mode("append").parquet(source)

    def ledger():
        return {r.demo_age_5_17: (r.reports, r.drops, r.first_loaded_at.hour, r.last_loaded_at.hour)
                for r in read_ledger(spark, out).collect()}

    land("a", 5, [1, 1, 2, None])
    land("b", 7, [1, 1, 1])
    update_ledger(spark, DEMOGRAPHIC, source, out, files_per_batch=1)
    assert ledger() == {1: (3, 2, 5, 7), 2: (1, 1, 5, 5), None: (1, 1, 5, 5)}
    land("c", 3, [1, 1, 2, None])  # drop a again under a new name
    land("a", 9, [2])  # a late part of drop a
    for _ in range(2):
        update_ledger(spark, DEMOGRAPHIC, source, out)
    assert ledger() == {1: (3, 3, 3, 7), 2: (2, 2, 3, 9), None: (1, 2, 3, 5)}


def test_ledger_takes_a_repeated_batch_once(spark, tmp_path):
    rows = demographic_rows(spark, "a", 5, [1, 1]).withColumn("date", spark.sql(
        "select date'2025-03-01' d").scalar())
    for batch in (0, 0, 1):
        append_counts(rows, batch, DEMOGRAPHIC, str(tmp_path / "counts"))
    line, = read_ledger(spark, str(tmp_path)).collect()
    assert (line.reports, line.drops) == (4, 1)


def test_ledger_writes_a_batch_where_it_was_read(spark, tmp_path):
    """Each part of a batch is appended as it is: nothing is shuffled for it."""
    rows = demographic_rows(spark, "a", 5, range(30)).repartition(3).withColumn("date", spark.sql(
        "select date'2025-03-01' d").scalar())
    append_counts(rows, 0, DEMOGRAPHIC, str(tmp_path / "counts"))
    assert len(list(tmp_path.rglob("*.parquet"))) == 3
    assert read_ledger(spark, str(tmp_path)).count() == 30


def test_ledger_leaves_out_an_attempt_that_was_stopped(spark, tmp_path):
    day = spark.sql("select date'2025-03-01' d").scalar()
    for counts in ([1], [1, 1, 2], [2]):
        append_counts(demographic_rows(spark, "a", 5, counts).withColumn("date", day), 0,
                      DEMOGRAPHIC, str(tmp_path / "counts"))
    got = read_ledger(spark, str(tmp_path)).select("demo_age_5_17", "reports", "drops").collect()
    assert sorted(map(tuple, got)) == [(1, 2, 1), (2, 1, 1)]


def test_pincodes_live_where_most_rows_say(spark, tmp_path):
    def row(state, district, pincode, n=1):
        return DAY, state, district, pincode, n, 0

    enrol = spark.createDataFrame([(*row("B", "x", "1"), 0), (*row(" b ", "X", "1.0", 2), 0),
                                   (*row(None, "x", "1", 3), 0)], ENROL)
    bio = spark.createDataFrame([(*row("A", "y", "1"), 1, 1), (*row("A", "z", "2"), 1, 1),
                                 (*row("A", "Y", "2"), 1, 1), (*row("q", None, " 3"), 1, 1)], BIO)
    demo = spark.createDataFrame([row("A", None, "2", 4), row("a", "y", None, 5), row(None, None, None, 6)], DEMO)
    clean = {"enrolment": enrol, "biometric": bio, "demographic": demo}
    got = directory.repair_places(clean, str(tmp_path))
    assert sorted(tuple(r) for r in got.collect()) == [
        ("1", "B", "X", 3, 2, 1), ("2", "A", "Y", 2, 1, 1), ("3", None, None, 0, 0, 0)]

    def repaired(feed):
        df = spark.read.parquet(str(tmp_path / feed))
        assert df.columns == clean[feed].columns
        return sorted((tuple(r)[1:5] for r in df.collect()), key=str)

    assert repaired("enrolment") == [("B", "X", "1", 1), ("B", "X", "1", 2), ("B", "X", "1", 3)]
    assert repaired("biometric") == [("A", "Y", "2", 1), ("A", "Y", "2", 1), ("B", "X", "1", 1),
                                     ("Q", None, "3", 1)]
    assert repaired("demographic") == [("A", "Y", "2", 4), ("A", "Y", None, 5), (None, None, None, 6)]


def test_staffing_follows_the_week_and_the_centres_pace(spark):
    rows = []
    for i in range(70):
        day = dt.date(2025, 1, 6) + dt.timedelta(i)
        if day.weekday() < 5:  # closed at weekends
            rows += [(day, "S", "D", "1", 50, None, operator, 7) for operator in (1, 2)]
            rows.append((day, "S", "D", "1", 100, 0, None, 7))
            rows.append((day, "S", "D", "2", 0, 30, None, 8))
    rows += [(dt.date(2025, 3, 1) + dt.timedelta(i), "S", "D", "3", 9, 9, 1, 9) for i in range(10)]
    days = staffing.centre_days(spark.createDataFrame(rows, BIO))
    got = staffing.centre_staffing_forecast(days).collect()
    # The feed ends on Friday 14 March; centre 9 has too few days.
    last = max(r[0] for r in rows)
    assert {(r.station_id, r.ds) for r in got} == {
        (s, last + dt.timedelta(i)) for s in (7, 8) for i in range(1, 31)}
    for r in got:
        usual = (200 if r.station_id == 7 else 30) * (r.ds.weekday() < 5)
        assert r.yhat == pytest.approx(usual, abs=usual * 0.1 + 5) and r.yhat >= 0
        assert r.pace == (50 if r.station_id == 7 else None)
        assert r.operators_needed == (None if r.pace is None else -(-r.yhat // 50))
    assert staffing.centre_staffing_forecast(days.where("false")).count() == 0


def split_cost(points, labels):
    return sum(((points[labels == i] - points[labels == i].mean(axis=0)) ** 2).sum() for i in set(labels))


def test_segments_are_as_tight_as_any_split(spark):
    rng = np.random.default_rng(5)
    for size in (3, 5, 9):
        points = np.round(rng.normal(size=(size, 2)), 1)
        rows = spark.createDataFrame([(i % size, *map(float, points[i % size])) for i in range(size + 2)],
                                     "id int, a double, b double")
        got = with_segments(rows, ["a", "b"], 3).collect()
        all_points = np.array([[r.a, r.b] for r in got])
        labels = np.array([r.segment for r in got])
        least = min(split_cost(all_points, np.array(split)[[r.id for r in got]])
                    for split in product(range(3), repeat=size))
        assert split_cost(all_points, labels) <= 1.05 * least + 1e-9
        means = [all_points[labels == i, 0].mean() for i in (1, 2, 3)]
        assert means == sorted(means, reverse=True)


def test_districts_need_all_feeds_to_get_a_segment(spark):
    enrol = spark.createDataFrame([(DAY, "S", d, "1", n, None, 0) for d, n in (("a", 9), ("A ", 90), ("b", 0), ("c", 5))]
                                  + [(DAY, None, "a", "1", 1, 1, 1)], ENROL)
    bio = spark.createDataFrame([(DAY, "s", d, "1", 4, 5, 1, 1) for d in "abd"], BIO)
    demo = spark.createDataFrame([(DAY, "S", d, "1", None, None) for d in "abc"], DEMO)
    logs = district_logs(dict(zip(FEEDS, (enrol, bio, demo))))
    assert sorted(tuple(r) for r in district_segments(logs).collect()) == [
        ("S", "A", pytest.approx(np.log(100)), pytest.approx(np.log(10)), 0, 1),
        ("S", "B", 0, pytest.approx(np.log(10)), 0, 2)]
    assert district_segments(logs.where("false")).count() == 0
