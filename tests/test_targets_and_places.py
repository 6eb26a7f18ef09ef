"""Policy targets, adult-only spikes, same-day updates and monthly place volumes
on small made-up feeds, with results worked out by hand."""

from __future__ import annotations

import datetime as dt

import pytest

from enrolytics.plans import audit, correlations, places, risk, targets, visits

DAY = dt.date(2025, 3, 1)
ENROL = "date date, state string, district string, pincode string, age_0_5 long, age_5_17 long, age_18_greater long"
BIO = "date date, state string, district string, pincode string, bio_age_5_17 long, bio_age_17_ long, station_id long"
DEMO = "date date, state string, district string, pincode string, demo_age_5_17 long, demo_age_17_ long"


def rows_of(df):
    return sorted((tuple(r) for r in df.collect()), key=str)


def test_centres_have_a_row_for_every_month(spark):
    bio = spark.createDataFrame([
        (dt.date(2024, 12, 31), "S", "D", "1", 60, 5, 7), (dt.date(2024, 12, 1), "S", "D", "1", 60, None, 7),
        (dt.date(2024, 12, 1), "S", "D", "1", None, 9, 8), (dt.date(2025, 2, 1), "S", "D", "1", 119, 9, 8),
        (dt.date(2025, 3, 5), None, None, None, 500, 1, None)], BIO)
    months = [dt.date(2024, 12, 1), dt.date(2025, 1, 1), dt.date(2025, 2, 1), dt.date(2025, 3, 1)]
    assert rows_of(targets.centre_monthly_target(bio)) == [
        (7, months[0], 120, True), (7, months[1], 0, False), (7, months[2], 0, False),
        (7, months[3], 0, False), (8, months[0], 0, False), (8, months[1], 0, False),
        (8, months[2], 119, False), (8, months[3], 0, False)]
    assert targets.centre_monthly_target(bio.where("false")).count() == 0
    assert targets.centre_monthly_target(bio.where("station_id is null")).count() == 0


def test_action_list_names_each_missed_target(spark):
    def district(name, a, b, c):
        return DAY, "S", name, "1", a, b, c

    enrol = spark.createDataFrame([
        district("all", 100, 500, 600), district("all", None, None, 800),  # 2,000 enrolled
        district("on target", 400, 1100, 500),  # exactly 20 %, 25 %
        district("no updates", 1001, None, None), district("small", 0, 0, 1000),
        (DAY, None, "x", "1", 0, 0, 5000)], ENROL)
    bio = spark.createDataFrame([
        (DAY, "S", "all", "1", 39, 61, 1), (DAY, "S", "on target", "1", 160, 240, 1),
        (DAY, "T", "no updates", "1", 9000, 0, 1)], BIO)
    assert rows_of(targets.district_action_list(enrol, bio)) == [
        ("S", "all", "adult_enrolment", 70.0, 25.0), ("S", "all", "child_enrolment", 5.0, 20.0),
        ("S", "all", "child_updates", 39.0, 40.0), ("S", "all", "missing_updates", 0.05, 0.2),
        ("S", "no updates", "missing_updates", 0.0, 0.2)]


def test_adult_spikes_are_judged_by_the_pincodes_own_days(spark):
    days = [dt.date(2025, 3, d) for d in range(1, 11)]
    rows = [(d, "S", "D", "1", 1, 0, 10) for d in days[:9]] + [(days[9], "S", "D", "1", None, 0, 60)] * 2
    rows += [(d, "S", "D", "2", 0, 0, 10) for d in days[:9]] + [(days[9], "S", "D", "2", 1, 0, 900)]
    rows += [(DAY, "S", "D", "3", 0, 0, 900), (DAY, "S", "D", None, 0, 0, 900)]
    got, = risk.adult_enrolment_spikes(spark.createDataFrame(rows, ENROL)).collect()
    # Nine days of 10 and one of 120: mean 21, squared deviations 9 * 121 + 9801.
    assert tuple(got)[:4] == ("1", days[9], 120, 21.0)
    assert got.sd_adults == pytest.approx((10890 / 9) ** 0.5)


def test_same_day_updates_count_each_row_once(spark):
    next_day = dt.date(2025, 3, 2)
    bio = spark.createDataFrame([
        (DAY, "Other", "D", "1", 1, 0, 1), (DAY, "S", "D", "1", 5, 5, 1), (DAY, "S", "D", "2", 0, None, 1),
        (DAY, "S", "D", None, 9, 9, 1)], BIO)
    demo = spark.createDataFrame([
        (DAY, "S", "D", "1", 1, 2), (DAY, "S", "D", "1", 1, 2), (next_day, "S", "D", "1", 4, None),
        (DAY, "S", "D", "2", 7, 0), (DAY, "S", "D", None, 0, 7), (DAY, "Z", None, "1", 0, None),
        (DAY, None, "D", "1", 50, 50)], DEMO)
    assert rows_of(visits.same_day_updates(bio, demo)) == [("S", 24, 6, 25.0), ("Z", 0, 0, None)]


def test_operators_are_compared_with_their_state_and_month(spark):
    april = dt.date(2025, 4, 1)
    rows = [(DAY, "S", 30, 70, 1), (DAY, " s ", 0, 100, 2), (DAY, "S", 60, 140, None),
            (april, "S", 10, None, 2), (april, "S", None, 10, 1), (april, "T", 0, 0, 3),
            (DAY, None, 50, 50, 1), (DAY, " ", 50, 50, 4)]
    bio = spark.createDataFrame(rows, "date date, state string, bio_age_5_17 long, bio_age_17_ long, "
                                      "operator_id long")
    got = {r[0]: tuple(r)[1:] for r in audit.operator_audit(bio).collect()}
    # In March 90 of 400 updates in S are for children, in April 10 of 20.
    assert got == {1: (110, 30, pytest.approx(27.5), pytest.approx(30 / 27.5)),
                   2: (110, 10, pytest.approx(27.5), pytest.approx(10 / 27.5)), 3: (0, 0, 0, None)}


def test_correlations_have_every_pair_at_every_level(spark):
    enrol = spark.createDataFrame([(DAY, s, "D", "1", n, 10, 0) for s, n in (("A", 10), ("b", 30), ("C", 90))]
                                  + [(DAY, "only here", "D", "1", 999, 1, 1)], ENROL)
    bio = spark.createDataFrame([(DAY, s, "D", None, 5, n, 1) for s, n in (("a ", 7), ("B", 5), ("C", -1))], BIO)
    demo = spark.createDataFrame([(DAY, s, None, "1", 0, 0) for s in "ABC"], DEMO)
    rows = {tuple(r)[:3]: tuple(r)[3:] for r in correlations.measure_correlations(
        {"enrolment": enrol, "biometric": bio, "demographic": demo}).collect()}
    assert len(rows) == 3 * 45
    assert rows["state", "age_0_5", "bio_age_17_"] == (3, pytest.approx(-1))  # 8 less one tenth
    assert rows["state", "age_0_5", "age_5_17"] == (3, None)
    assert rows["district", "age_0_5", "bio_age_17_"] == (0, None)


def test_place_volumes_merge_spellings_and_keep_levels_apart(spark):
    enrol = spark.createDataFrame([
        (DAY, "Tirolé", "North", "123456", 1, 2, 3), (DAY, "  tirolé ", "NORTH ", " 123456.0", 4, None, 0),
        (DAY, "TIROLÉ", None, "123456", 10, 0, 0), (DAY, None, "North", "123456", 100, 0, 0),
        (DAY, " ", "North", "123456", 1000, 0, 0)], ENROL)
    bio = spark.createDataFrame([(dt.date(2025, 3, 31), "TIROLÉ", "north", None, 5, 6, 1)], BIO)
    demo = spark.createDataFrame([(dt.date(2025, 4, 1), "B", None, None, None, None)], DEMO)
    april, state = dt.date(2025, 4, 1), "TIROLÉ"
    got = places.place_month_volumes({"enrolment": enrol, "biometric": bio, "demographic": demo})
    assert rows_of(got) == sorted([
        (DAY, "country", None, None, None, 1120, 11, 0), (DAY, "state", state, None, None, 20, 11, 0),
        (DAY, "district", state, "NORTH", None, 10, 11, 0),
        (DAY, "pincode", state, "NORTH", "123456", 10, 0, 0),
        (april, "country", None, None, None, 0, 0, 0), (april, "state", "B", None, None, 0, 0, 0)], key=str)
