"""Per-drop load quality on hand-built drops, checked against a brute-force
count in plain Python and against the identity rows = new + repeats +
re-deliveries."""

from __future__ import annotations

import datetime as dt
import re
from collections import Counter

from hypothesis import given, settings
from hypothesis import strategies as st

from enrolytics.functions.dates import parse_day_first
from enrolytics.plans.quality import QUALITY_COLUMNS, drop_quality, feed_quality
from enrolytics.sources.feeds import BIOMETRIC, DEMOGRAPHIC, ENROLMENT, feed_schema

T1 = dt.datetime(2025, 3, 2, tzinfo=dt.timezone.utc)
T2 = dt.datetime(2025, 3, 5, tzinfo=dt.timezone.utc)


def drop(word: str, day: int, shard: int = 0) -> str:
    return f"landing/x/2025/03/{word}_drop_202503{day:02d}_shard{shard:02d}.csv"


def rows_of(spark, spec, rows):
    schema = feed_schema(spec)
    data = [tuple(r.get(f.name) for f in schema.fields) for r in rows]
    return spark.createDataFrame(data, schema)


def brute_force(rows, kept_word):
    """Counts per drop: each line is first delivered by its earliest copy."""
    names = [f.name for f in feed_schema(BIOMETRIC).fields
             if f.name not in ("source_file", "loaded_at")]

    def line(r):
        return tuple(r.get(n) for n in names)

    first: dict = {}
    for r in rows:
        k = line(r)
        first[k] = min(first.get(k, (r["loaded_at"], r["source_file"])),
                       (r["loaded_at"], r["source_file"]))
    out = {}
    for f in {r["source_file"] for r in rows}:
        mine = [r for r in rows if r["source_file"] == f]
        copies = Counter(line(r) for r in mine)
        new = sum(1 for k in copies if first[k][1] == f)
        undated = sum(1 for r in mine if not _dated(r["date"]))
        kept = len(mine) - undated if kept_word in f.rsplit("/", 1)[-1] else 0
        times = [r["loaded_at"] for r in mine]
        out[f] = (min(times), max(times), len(mine), undated, len(mine) - len(copies),
                  len(copies) - new, new, kept)
    return out


DAY_SHAPES = ((r"\d{1,2}-\d{1,2}-\d{4}", "%d-%m-%Y"), (r"\d{1,2}/\d{1,2}/\d{4}", "%d/%m/%Y"),
              (r"\d{4}-\d{1,2}-\d{1,2}", "%Y-%m-%d"))


def _dated(text) -> bool:
    if text is None:
        return False
    for shape, fmt in DAY_SHAPES:
        if re.fullmatch(shape, text):
            try:
                dt.datetime.strptime(text, fmt)
                return True
            except ValueError:
                return False
    return False


def collect(df):
    utc = dt.timezone.utc
    return {r.source_file: (r.first_loaded_at.replace(tzinfo=utc),
                            r.last_loaded_at.replace(tzinfo=utc), r.rows, r.undated_rows,
                            r.exact_repeat_rows, r.redelivered_rows, r.new_rows,
                            r.dashboard_rows) for r in df.collect()}


def bio(date, state, pincode, a, b, source, at, **kw):
    return {"date": date, "state": state, "pincode": pincode, "bio_age_5_17": a,
            "bio_age_17_": b, "source_file": source, "loaded_at": at, **kw}


def test_repeats_redeliveries_and_undated_rows(spark):
    first, later, same_time = drop("biometric", 2), drop("biometric", 5), drop("biometric", 2, 1)
    rows = [
        bio("01-03-2025", "S", "100001", 1, 2, first, T1),
        bio("01-03-2025", "S", "100001", 1, 2, first, T1),       # exact copy in the drop
        bio(None, None, None, None, None, first, T1),            # an all-null line
        bio(None, None, None, None, None, first, T1),            # and its copy
        bio("31-02-2025", "S", "100002", 4, 0, first, T1),       # not a real day
        bio("01-03-2025", "S", "100001", 1, 2, later, T2),       # re-delivered
        bio("01-03-2025", "S", "100001", 1, 2, later, T2),       # re-delivered, then copied
        bio(None, None, None, None, None, later, T2),            # null line re-delivered
        bio("2025-03-01", "S", "100003", 0, 0, later, T2),       # ISO day, new
        bio("31-02-2025", "S", "100002", 4, 0, same_time, T1),   # same moment, later name
    ]
    got = collect(drop_quality(rows_of(spark, BIOMETRIC, rows), BIOMETRIC))
    assert got == brute_force(rows, "biometric")
    assert got[first][2:] == (5, 3, 2, 0, 3, 2)
    assert got[later][2:] == (4, 1, 1, 2, 1, 3)
    assert got[same_time][2:] == (1, 1, 0, 1, 0, 0)


def test_enrolment_second_spelling_only_without_dated_first_spelling(spark):
    def enrol(date, source):
        return {"date": date, "state": "S", "age_0_5": 1, "source_file": source, "loaded_at": T1}

    primary, other = drop("enrolment", 2), drop("enrollment", 2)
    undated_primary = [enrol("N/A", primary), enrol("02-03-2025", other)]
    got = collect(drop_quality(rows_of(spark, ENROLMENT, undated_primary), ENROLMENT))
    assert got[primary][-1] == 0 and got[other][-1] == 1
    dated_primary = [enrol("01-03-2025", primary), enrol("02-03-2025", other)]
    got = collect(drop_quality(rows_of(spark, ENROLMENT, dated_primary), ENROLMENT))
    assert got[primary][-1] == 1 and got[other][-1] == 0


def test_every_feed_in_one_table(spark):
    raws = {
        "enrolment": rows_of(spark, ENROLMENT, [
            {"date": "01-03-2025", "source_file": drop("enrolment", 2), "loaded_at": T1}]),
        "biometric": rows_of(spark, BIOMETRIC, [
            bio("01-03-2025", "S", "1", 1, 1, drop("biometric", 2), T1)]),
        "demographic": rows_of(spark, DEMOGRAPHIC, [
            {"date": "1/3/2025", "source_file": drop("demographic", 2), "loaded_at": T1}]),
    }
    df = feed_quality(raws)
    assert df.columns == QUALITY_COLUMNS
    assert sorted(r.feed for r in df.collect()) == ["biometric", "demographic", "enrolment"]


line = st.tuples(st.sampled_from(["01-03-2025", "1/3/2025", "2025-3-1", "30-02-2025", None]),
                 st.sampled_from(["S", "s ", None]), st.sampled_from([0, 1, None]))
# A drop's rows may land at different times, and one time may span drops.
delivery = st.tuples(st.sampled_from([T1, T2]), st.sampled_from([0, 1, 2]), line)


@settings(max_examples=15, deadline=None)
@given(st.lists(delivery, min_size=1, max_size=25))
def test_matches_brute_force_on_random_drops(spark, deliveries):
    rows = [bio(date, state, "1", a, 0, drop("biometric", 2, shard), at)
            for at, shard, (date, state, a) in deliveries]
    got = collect(drop_quality(rows_of(spark, BIOMETRIC, rows), BIOMETRIC))
    assert got == brute_force(rows, "biometric")
    for _, _, total, _, repeats, redelivered, new, _ in got.values():
        assert total == new + repeats + redelivered


def test_day_parser_agrees_with_brute_force_dates(spark):
    texts = ["01-03-2025", "1/3/2025", "2025-3-1", "30-02-2025", "01.03.2025", "", None]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = [r.d is not None for r in df.select(parse_day_first(df.t).alias("d")).collect()]
    assert got == [_dated(t) for t in texts]


def test_rows_are_dealt_out_by_line_once(spark, capsys):
    """One shuffle by line and one by drop; no table of lines is held before the first."""
    rows = [{"date": "01-03-2025", "source_file": drop("biometric", 2), "loaded_at": T1}]
    drop_quality(rows_of(spark, BIOMETRIC, rows), BIOMETRIC).explain()
    steps = [line for line in capsys.readouterr().out.splitlines() if "Exchange" in line
             or "Aggregate" in line]
    assert sum("Exchange" in line for line in steps) == 2
    assert "Exchange" in steps[-1]
