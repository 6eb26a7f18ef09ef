"""Hand-sized cases for the rules every analysis shares: null and zero
handling, ties, medians, z-scores, peaks, skewness, shapes and dates."""

from __future__ import annotations

import datetime as dt
import math

import pytest
from pyspark.sql import functions as F

from enrolytics.functions.dates import parse_day_first, parse_day_month_year
from enrolytics.operators.density import distribution_shape, mark_peaks
from enrolytics.operators.stats import sample_skewness
from enrolytics.plans import (awareness, districts, maintenance, maturity, monitoring,
                              seasonality, stability)
from enrolytics.sources.feeds import BIOMETRIC, DEMOGRAPHIC, ENROLMENT, feed_schema

LOADED = dt.datetime(2025, 3, 2, tzinfo=dt.timezone.utc)


def feed(spark, spec, rows):
    """Rows given as dicts over the feed's landed columns; unspecified cells
    get a valid date, a drop name of the feed and NULL."""
    schema = feed_schema(spec)
    word = spec.file_words[0]
    base = {"date": "01-03-2025", "source_file": f"landing/{word}/2025/03/{word}_drop_20250302_"
            "shard00.csv", "loaded_at": LOADED}
    data = [tuple({**base, **r}.get(f.name) for f in schema.fields) for r in rows]
    return spark.createDataFrame(data, schema)


def enrol(state, district, a, b, c, **kw):
    return {"state": state, "district": district, "age_0_5": a, "age_5_17": b,
            "age_18_greater": c, **kw}


def test_sum_then_add_against_add_then_sum(spark):
    e = feed(spark, ENROLMENT, [enrol("S", "D", 10, 5, 5), enrol("S", "D", 10, None, 0)])
    b = feed(spark, BIOMETRIC, [{"state": "S", "bio_age_5_17": 1, "bio_age_17_": 1}])
    d = feed(spark, DEMOGRAPHIC, [{"state": "S", "demo_age_5_17": 1, "demo_age_17_": 1}])
    q01 = awareness.enrolment_awareness(e).first()
    assert q01.total_enrolment == 30
    assert math.isclose(q01.child_share_pct, 66.66666666666667)
    assert districts.district_deviation(e).first().total_enrolment == 20
    assert maturity.maturity_matrix(e, b, d).first().growth_quality_pct == 100.0


def test_zero_totals_and_ties_are_poor_awareness(spark):
    e = feed(spark, ENROLMENT, [enrol("Z", "D", 0, 0, 0), enrol("T", "D", 5, 0, 5)])
    got = {r.state: r for r in awareness.enrolment_awareness(e).collect()}
    assert got["Z"].child_share_pct is None and got["Z"].status.startswith("Poor")
    assert got["T"].status.startswith("Poor")


def test_null_keys_leave_only_their_grouping(spark):
    e = feed(spark, ENROLMENT, [enrol(None, "D", 1, 1, 1), enrol("S", None, 2, 2, 2)])
    assert [r.total_enrolment for r in awareness.enrolment_awareness(e).collect()] == [6]
    assert districts.district_deviation(e).count() == 0


def test_district_median_and_single_best(spark):
    rows = [enrol("S", name, total, 0, 0) for name, total in
            (("a", 10), ("b", 20), ("c", 40), ("d", 40))]
    got = {r.district: r for r in districts.district_deviation(feed(spark, ENROLMENT, rows))
           .collect()}
    assert {r.state_median for r in got.values()} == {30.0}
    assert [got[k].deviation for k in "abcd"] == [-20.0, -10.0, 10.0, 10.0]
    assert [got[k].label for k in "abcd"] == ["", "", "c", ""]


def test_median_point_is_high_on_both_axes(spark):
    df = spark.createDataFrame([("p1", 1.0, 1.0), ("p2", 2.0, 2.0), ("p3", 3.0, 3.0)],
                               "state string, x double, y double")
    got = {r.state: r.q for r in maintenance.median_quadrants(
        df, "x", "y", ("HH", "LH", "LL", "HL"), "q").collect()}
    assert got == {"p1": "LL", "p2": "HH", "p3": "HH"}


@pytest.mark.parametrize("means, factor, label", [
    ((10.0, 30.0), 1.5, "Stable Demand"), ((10.0, 10.0, 40.0), 2.0, "Highly Seasonal")])
def test_seasonality_factor(spark, means, factor, label):
    rows = [("biometric", "bio_age_5_17", i + 1, f"M{i + 1}", v) for i, v in enumerate(means)]
    prof = spark.createDataFrame(rows, "feed string, measure string, month_num int, "
                                       "month_name string, avg_per_record double")
    got = seasonality.seasonality_summary(prof).first()
    assert math.isclose(got.factor, factor) and got.label == label


def test_zero_demographic_volume_gives_null_ratio(spark):
    b = feed(spark, BIOMETRIC, [{"state": "S", "bio_age_5_17": 4, "bio_age_17_": 6}])
    d = feed(spark, DEMOGRAPHIC, [{"state": "S", "demo_age_5_17": 0, "demo_age_17_": 0}])
    assert stability.stability_ratio(b, d).first().stability_ratio is None


def test_stability_outlier_threshold(spark):
    ratios = spark.createDataFrame([(f"s{i}", float(v)) for i, v in enumerate([1, 1, 1, 1, 1, 10])],
                                   "state string, stability_ratio double")
    got = stability.stability_outliers(ratios).collect()
    assert len(got) == 1 and got[0].state == "s5"
    assert math.isclose(got[0].threshold, 9.848469, rel_tol=1e-6)


def test_child_gap_z_scores(spark):
    rows = []
    for i, pct in enumerate([50, 50, 50, 50, 10]):
        rows.append(enrol("S", f"d{i}", 0, pct * 10, 1000 - pct * 10))
    rows.append(enrol("S", "small", 0, 250, 250))
    clean = feed(spark, ENROLMENT, rows).withColumn("date", F.to_date(F.lit("2025-03-01")))
    got = monitoring.child_gap_districts(clean).collect()
    assert len(got) == 1 and got[0].district == "d4"
    assert math.isclose(got[0].state_mean_pct, 42.0)
    assert math.isclose(got[0].z, -1.788854, rel_tol=1e-6)


def test_constant_and_single_groups_in_z_scores(spark):
    df = spark.createDataFrame([("a", 5.0), ("a", 5.0), ("b", 7.0)], "g string, v double")
    got = {r.g: r.z for r in monitoring.group_zscore(df, ["g"], "v").collect()}
    assert got["a"] == 0.0 and got["b"] is None


def test_ghost_districts_drop_missing_and_keep_zero(spark):
    e = feed(spark, ENROLMENT, [enrol("S", "none", 2000, 0, 0), enrol("S", "zero", 2000, 0, 0)])
    b = feed(spark, BIOMETRIC, [{"state": "S", "district": "zero", "bio_age_5_17": 0,
                                 "bio_age_17_": 0}])
    to_date = F.to_date(F.lit("2025-03-01"))
    got = monitoring.ghost_districts(e.withColumn("date", to_date),
                                     b.withColumn("date", to_date)).collect()
    assert [(r.district, r.ratio) for r in got] == [("zero", 0.0)]


def test_bias_corrected_skewness(spark):
    df = spark.createDataFrame([(float(v),) for v in (1, 2, 3, 4, 10, 50)], "v double")
    assert math.isclose(df.select(sample_skewness("v")).first()[0], 2.306746, rel_tol=1e-6)
    const = spark.createDataFrame([(1.0,)] * 4, "v double")
    assert const.select(sample_skewness("v")).first()[0] == 0.0


@pytest.mark.parametrize("values, peaks", [
    ((0, 1, 1, 1, 0), [2]), ((0, 1, 1, 0), [1]), ((3, 2, 1), []), ((1, 3, 1, 3, 1), [1, 3])])
def test_interior_peaks(spark, values, peaks):
    grid = spark.createDataFrame([("m", i, float(i), float(v)) for i, v in enumerate(values)],
                                 "metric string, point int, x double, density double")
    got = sorted(r.point for r in mark_peaks(grid, ["metric"]).where("is_peak").collect())
    assert got == peaks


def test_shape_labels_for_small_empty_and_constant_groups(spark):
    rows = [("four", float(v)) for v in range(4)] + [("nulls", None)] * 5 + [("flat", 3.0)] * 5
    df = spark.createDataFrame(rows, "g string, v double")
    got = {r.g: r.shape for r in distribution_shape(df, ["g"], "v").collect()}
    assert got == {"four": "Insufficient data for pattern analysis.",
                   "nulls": "No data available.", "flat": "Uniform/Flat"}


def test_date_rules(spark):
    texts = ["01-03-2025", "1-3-2025", "01/03/2025", "2025-03-01", "31-02-2025", "01-03-25",
             "junk", None, " 01-03-2025", "001-03-2025"]
    df = spark.createDataFrame([(t,) for t in texts], "d string")
    got = df.select(parse_day_month_year(F.col("d")).alias("a"),
                    parse_day_first(F.col("d")).alias("b")).collect()
    day = dt.date(2025, 3, 1)
    assert [r.a for r in got] == [day, day] + [None] * 8
    assert [r.b for r in got] == [day] * 4 + [None] * 6


def test_measure_columns_and_lines_of_all_feeds(spark):
    from enrolytics.sources.feeds import LINE_COLUMNS, activity_lines, measure_columns

    a = spark.createDataFrame([(1, 2, 3, "x")], "age_0_5 long, Pincode_Num long, "
                                                "State_Code int, state string")
    assert measure_columns(a) == ["age_0_5", "Pincode_Num"]
    assert measure_columns(a, ("pincode",), match="contains") == ["age_0_5", "State_Code"]
    clean = {"enrolment": feed(spark, ENROLMENT, [enrol("S", "D", 1, 2, 3)] * 2),
             "biometric": feed(spark, BIOMETRIC, [{"state": "S", "bio_age_17_": 4, "station_id": 9}])}
    lines = activity_lines(clean)
    assert lines.columns == ["feed", *LINE_COLUMNS]
    rows = sorted(lines.collect(), key=lambda r: r.feed)
    assert (rows[0].bio_age_17_, rows[0].station_id, rows[0].age_0_5) == (4, 9, None)
    assert rows[1] == rows[2] and rows[1].age_18_greater == 3 and rows[1].operator_id is None


@pytest.mark.parametrize("max_groups", [None, 100])
def test_order_statistics_match_a_sort_and_sparks_percentile(spark, max_groups):
    import random

    from enrolytics.operators.stats import interpolated_percentile, order_statistics

    rnd = random.Random(7)
    data = ([("hot", float(rnd.randint(0, 50))) for _ in range(3000)]      # many ties
            + [("small", float(v)) for v in (3.0, 1.0, 2.0)]
            + [("one", 5.0), ("two", 1.0), ("two", 4.0), ("nulls", None), ("nulls", 2.5)]
            + [(f"g{i}", rnd.random()) for i in range(40) for _ in range(rnd.randint(1, 30))])
    df = spark.createDataFrame(data, "g string, v double").repartition(7)
    got = {r.g: r for r in order_statistics(df, ["g"], "v", {
        "lowest": lambda n: F.lit(0), "highest": lambda n: n - 1,
        "third_largest": lambda n: F.greatest(n - 3, F.lit(0))},
        max_groups=max_groups).collect()}
    by_group: dict[str, list[float]] = {}
    for g, v in data:
        if v is not None:
            by_group.setdefault(g, []).append(v)
    assert set(got) == set(by_group)
    for g, values in by_group.items():
        values.sort()
        r = got[g]
        assert (r.n, r.lowest, r.highest) == (len(values), values[0], values[-1])
        assert r.third_largest == values[max(len(values) - 3, 0)]
    expected = {r.g: r.p for r in df.groupBy("g").agg(
        F.percentile("v", F.lit(0.95)).alias("p")).collect()}
    mine = {r.g: r.percentile for r in interpolated_percentile(
        df, ["g"], "v", 0.95, max_groups=max_groups).collect()}
    assert mine == {g: p for g, p in expected.items() if p is not None}


def test_sorted_positions_split_a_hot_value_over_tasks(spark):
    from enrolytics.operators.stats import sorted_with_positions

    n = 30_000
    # A third of the keys share one score, as identical features would give.
    df = spark.range(n).select(
        F.col("id").cast("string").alias("key"), F.lit("f").alias("g"),
        F.when(F.col("id") % 3 == 0, F.lit(0.5)).otherwise(F.col("id") / n).alias("score"))
    # Small partitions would be merged by adaptive execution; keep them apart
    # so the split of the tied value over tasks is visible.
    key = "spark.sql.adaptive.coalescePartitions.enabled"
    before = spark.conf.get(key)
    spark.conf.set(key, "false")
    try:
        pos = sorted_with_positions(df.repartition(8), ["g"], "score")
    finally:
        spark.conf.set(key, before)
    stats = pos.agg(F.count(F.lit(1)).alias("rows"), F.countDistinct("_pos").alias("distinct"),
                    F.min("_pos").alias("lo"), F.max("_pos").alias("hi")).first()
    assert (stats.rows, stats.distinct, stats.lo, stats.hi) == (n, n, 0, n - 1)
    ordered = [r.score for r in pos.orderBy("_pos").select("score").collect()]
    assert ordered == sorted(ordered)
    sizes = [r["count"] for r in pos.groupBy(F.spark_partition_id()).count().collect()]
    assert len(sizes) > 1 and max(sizes) < 2 * n / len(sizes)


def test_zero_update_districts_keep_districts_without_biometric_rows(spark):
    e = feed(spark, ENROLMENT, [
        enrol("S", "None", 3, 0, 0),          # no biometric rows at all
        enrol("S", "Zeros", 1, 1, 1),         # biometric rows that add up to 0
        enrol("S", "Busy", 5, 0, 0),          # real updates: not listed
        enrol("S", "Idle", 0, 0, None),       # enrols nobody: not listed
        enrol(None, "Keyless", 9, 9, 9),      # no state: in no district
        enrol("S", "Zeros", 2, None, 0),
    ])
    b = feed(spark, BIOMETRIC, [
        {"state": "S", "district": "Zeros", "bio_age_5_17": 0, "bio_age_17_": None},
        {"state": "S", "district": "Zeros", "bio_age_5_17": 0, "bio_age_17_": 0},
        {"state": "S", "district": "Busy", "bio_age_5_17": 4, "bio_age_17_": 0},
        {"state": "S", "district": "Idle"},
    ])
    got = {r.district: (r.enrolment_volume, r.biometric_rows, r.biometric_volume)
           for r in monitoring.zero_update_districts(e, b).collect()}
    assert got == {"None": (3, 0, 0), "Zeros": (5, 2, 0)}


def test_spreading_leaves_split_inputs_alone(spark):
    from enrolytics.session import spread_over_cores

    cores = spark.sparkContext.defaultParallelism
    split = spark.range(1000, numPartitions=cores * 2)
    assert spread_over_cores(split) is split
    single = spark.range(1000, numPartitions=1)
    spread = spread_over_cores(single)
    assert spread.rdd.getNumPartitions() == cores
    assert sorted(r.id for r in spread.collect()) == list(range(1000))
