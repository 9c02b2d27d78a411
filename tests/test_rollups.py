"""Golden consolidations, rollup rules and merge properties."""

import random

import pytest
from pyspark.sql import functions as F

from fixtures import GOLDEN_END, GOLDEN_START, utc
from tagrollup import schemas
from tagrollup.functions import time
from tagrollup.functions.time import Period
from tagrollup.operators import rollups

PERIOD = Period.parse(GOLDEN_START, GOLDEN_END)


def _labelled(df, offset=120):
    return sorted(
        (r["tag_key"], r["tag_value"], r["channel"], r["start"], r["end"],
         r["sum_value"], r["min_value"], r["max_value"], r["sample_count"])
        for r in df.select("*", time.iso_label(F.col("period_start"), offset).alias("start"),
                           time.iso_label(F.col("period_end"), offset).alias("end")).collect())


def test_counts_do_not_wrap(spark):
    rows = [("s", "GDT", utc("2016-04-02T00:00:00+02:00"), 1.0, 0.0, 1.0, 2147483647)] * 2
    daily = spark.createDataFrame(rows, schemas.DAILY)
    merged = rollups.merge_summaries(daily, ["channel"]).first()
    assert merged["sample_count"] == 4294967294


def test_nan_ranks_above_numbers_and_nulls_are_ignored(spark):
    rows = [("s", "GDT", utc("2016-04-02T00:00:00+02:00"), 1.0, None, float("nan"), 1),
            ("s", "GDT", utc("2016-04-03T00:00:00+02:00"), 2.0, 0.5, 3.0, 1),
            ("s", "GDT", utc("2016-04-04T00:00:00+02:00"), 2.0, None, None, 0)]
    merged = rollups.merge_summaries(spark.createDataFrame(rows, schemas.DAILY), ["channel"]).first()
    assert merged["min_value"] == 0.5 and merged["max_value"] != merged["max_value"]


def test_merge_ignores_order_and_partitioning(spark):
    rnd = random.Random(7)
    rows = [("s%d" % rnd.randint(1, 5), "GDT", utc("2016-04-%02dT00:00:00+02:00" % rnd.randint(2, 28)),
             round(rnd.uniform(-5, 50), 3), round(rnd.uniform(-5, 5), 3), round(rnd.uniform(5, 9), 3),
             rnd.randint(0, 96)) for _ in range(300)]
    base = spark.createDataFrame(rows, schemas.DAILY)
    shuffled = spark.createDataFrame(list(reversed(rows)), schemas.DAILY).repartition(7)
    a = sorted(rollups.merge_summaries(base, ["source"]).collect())
    b = sorted(rollups.merge_summaries(shuffled, ["source"]).collect())
    assert [r[0] for r in a] == [r[0] for r in b]
    for x, y in zip(a, b):
        assert x[1] == pytest.approx(y[1]) and x[2:] == y[2:]


def test_days_add_up_to_the_range_when_all_stamps_are_day_ends(spark):
    rows = [("s%d" % (i % 3), "GDT", utc("2016-04-%02dT00:00:00+02:00" % (2 + i % 20)), float(i), 0.0, 1.0, 1)
            for i in range(60)]
    daily = spark.createDataFrame(rows, schemas.DAILY).dropDuplicates(["source", "date"])
    tag_rows = spark.createDataFrame([("s0", "GDT", "zipCode", "1"), ("s1", "GDT", "zipCode", "1"),
                                      ("s2", "GDT", "zipCode", "2")], schemas.TAGS)
    days = rollups.rollup_tags_daily(daily, tag_rows, "GDT", PERIOD).groupBy("tag_value").agg(
        F.sum("sum_value").alias("s"), F.sum("sample_count").alias("n"))
    month = rollups.rollup_tags_period(daily, tag_rows, "GDT", PERIOD).select("tag_value", "sum_value", "sample_count")
    assert sorted(tuple(r) for r in days.collect()) == sorted(tuple(r) for r in month.collect())


def test_fixed_offset_days_ignore_dst(spark):
    period = Period.parse("2016-10-29T00:00+02:00", "2016-11-01T00:00+02:00")
    stamps = ["2016-10-30T00:00:00+02:00", "2016-10-31T00:00:00+02:00", "2016-10-31T00:00:00+01:00"]
    rows = [("s", "GDT", utc(t), 1.0, 1.0, 1.0, 1) for t in stamps]
    tag_rows = spark.createDataFrame([("s", "GDT", "zipCode", "1")], schemas.TAGS)
    got = rollups.rollup_tags_daily(spark.createDataFrame(rows, schemas.DAILY), tag_rows, "GDT", period)
    spans = {(r["period_end"] - r["period_start"]).total_seconds() for r in got.collect()}
    assert got.count() == 2 and spans == {86400.0}


def test_a_tag_copied_many_times_counts_every_copy_without_repeating_facts(spark):
    rows = [("s", "GDT", utc("2016-04-%02dT00:00:00+02:00" % d), 1.5, 0.5, 1.0, 3) for d in range(2, 12)]
    daily = spark.createDataFrame(rows, schemas.DAILY)
    # Made-up tags: one row copied a thousand times next to a single row.
    tag_rows = spark.createDataFrame([("s", "GDT", "zipCode", "1")] * 1000 + [("s", "GDT", "city", "A")], schemas.TAGS)
    got = {r["tag_key"]: r for r in rollups.rollup_tags_period(daily, tag_rows, "GDT", PERIOD).collect()}
    assert got["zipCode"]["sum_value"] == pytest.approx(15.0 * 1000)
    assert got["zipCode"]["sample_count"] == 30 * 1000
    assert got["city"]["sample_count"] == 30
    days = rollups.rollup_tags_daily(daily, tag_rows, "GDT", PERIOD).where("tag_key = 'zipCode'").collect()
    assert len(days) == 10 and {r["sample_count"] for r in days} == {3000}
    pairs = rollups.rollup_tag_pairs(daily, tag_rows.unionByName(
        spark.createDataFrame([("s", "GDT", "segment", "x")] * 3, schemas.TAGS)), "GDT", PERIOD).first()
    assert pairs["sample_count"] == 30 * 1000 * 3


def _merge_in_python(rows):
    """Sum of sums, least min, greatest max, sum of counts; NaN above numbers, nulls ignored."""
    def rank(x):
        return (1, 0.0) if x != x else (0, x)
    mins = [r[1] for r in rows if r[1] is not None]
    maxs = [r[2] for r in rows if r[2] is not None]
    return (sum(r[0] for r in rows), min(mins, key=rank) if mins else None,
            max(maxs, key=rank) if maxs else None, sum(r[3] for r in rows))


def test_merge_matches_the_rule_on_random_summaries(spark):
    from hypothesis import given, settings
    from hypothesis import strategies as st

    value = st.one_of(st.none(), st.just(float("nan")), st.floats(-1e3, 1e3, allow_nan=False))
    row = st.tuples(st.integers(0, 4), st.floats(-1e3, 1e3, allow_nan=False), value, value, st.integers(0, 96))

    @settings(max_examples=15, deadline=None)
    @given(st.lists(row, min_size=1, max_size=30))
    def check(rows):
        df = spark.createDataFrame(
            [(f"s{g}", "GDT", utc("2016-04-02T00:00:00+02:00"), s, lo, hi, n) for g, s, lo, hi, n in rows],
            schemas.DAILY)
        got = {r["source"]: r for r in rollups.merge_summaries(df, ["source"]).collect()}
        for g in {r[0] for r in rows}:
            want = _merge_in_python([r[1:] for r in rows if r[0] == g])
            have = got[f"s{g}"]
            assert have["sum_value"] == pytest.approx(want[0])
            for a, b in ((have["min_value"], want[1]), (have["max_value"], want[2])):
                assert (a is None and b is None) or (a != a and b != b) or a == b
            assert have["sample_count"] == want[3]

    check()


def test_top_values_rank_nan_first_then_by_sum_and_value(spark):
    rows = [("zipCode", v, "GDT", None, None, s, 0.0, 1.0, 1) for v, s in
            [("b", 5.0), ("a", 5.0), ("c", float("nan")), ("d", 9.0), ("e", -1.0)]]
    cons = spark.createDataFrame(rows, schemas.CONSOLIDATION)
    got = [(r["rank"], r["tag_value"]) for r in rollups.top_values(cons, 4).orderBy("rank").collect()]
    assert got == [(1, "c"), (2, "d"), (3, "a"), (4, "b")]
