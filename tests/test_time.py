"""Labels, Central European offsets and local calendar periods."""

from datetime import timezone

from pyspark.sql import functions as F

from fixtures import utc
from tagrollup import schemas
from tagrollup.functions import time
from tagrollup.operators import rollups


def _one(spark, column, ts):
    return spark.createDataFrame([(utc(ts),)], "t timestamp").select(column).first()[0]


def test_labels_use_the_fixed_offset_not_the_session_zone(spark):
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        assert _one(spark, time.iso_label(F.col("t"), 60), "2025-11-01T23:00:00+00:00") \
            == "2025-11-02T00:00:00.000+01:00"
        assert _one(spark, time.iso_label(F.col("t"), 0), "2025-11-01T23:00:00.123+00:00") \
            == "2025-11-01T23:00:00.123Z"
        assert _one(spark, time.iso_label(F.col("t"), -90), "2025-01-01T00:00:00+00:00") \
            == "2024-12-31T22:30:00.000-01:30"
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")


def test_labels_parse_back_to_the_instant(spark):
    df = spark.createDataFrame([(utc("2025-11-01T23:00:00+00:00"),)], "t timestamp")
    back = df.select(time.parse_label(time.iso_label(F.col("t"), 60)).alias("b"), "t").first()
    assert back["b"] == back["t"]


def test_cet_offset_switches_at_one_utc(spark):
    cases = {
        "2025-03-30T00:59:59+00:00": 1, "2025-03-30T01:00:00+00:00": 2,
        "2025-10-26T00:59:59+00:00": 2, "2025-10-26T01:00:00+00:00": 1,
        "2025-07-01T12:00:00+00:00": 2, "2025-12-01T12:00:00+00:00": 1,
    }
    for ts, hours in cases.items():
        assert _one(spark, time.cet_offset_us(F.col("t")), ts) == hours * time.HOUR_US, ts


def test_local_months_and_days(spark):
    rows = [("s", "GDT", utc(t), 1.0, 1.0, 1.0, 1) for t in (
        "2025-10-31T23:00:00+00:00",   # local midnight closing 31 October: October
        "2025-10-01T00:00:00+02:00",   # local midnight opening October: September
        "2025-03-30T00:00:00+01:00",   # closes 29 March
        "2025-03-31T00:00:00+02:00",   # closes 30 March, a 23-hour day
        "2025-10-27T00:00:00+01:00",   # closes 26 October, a 25-hour day
        "2025-06-01T12:00:00+02:00",   # local noon: no day
    )]
    daily = spark.createDataFrame(rows, schemas.DAILY)
    months = {r["date"].replace(tzinfo=timezone.utc): r["month"]
              for r in rollups.with_month_bounds(rollups.with_local_month(daily, 2025)).collect()}
    assert months[utc("2025-10-31T23:00:00+00:00")] == "2025-10"
    assert months[utc("2025-10-01T00:00:00+02:00")] == "2025-09"
    days = rollups.local_day_facts(daily, 2025).collect()
    hours = sorted((r["date"] - r["period_start"]).total_seconds() / 3600 for r in days)
    assert hours == [23.0, 24.0, 24.0, 24.0, 25.0]


def test_day_calendar_lists_day_ends_and_overshoots_a_partial_day(spark):
    from tagrollup.functions.time import Period
    from tagrollup.operators.calendar import day_calendar

    april = day_calendar(spark, Period.parse("2016-04-01T00:00+02:00", "2016-05-01T00:00+02:00")).collect()
    assert len(april) == 30
    assert april[0]["label"] == "2016-04-02T00:00:00.000+02:00"
    assert april[-1]["label"] == "2016-05-01T00:00:00.000+02:00"
    partial = day_calendar(spark, Period.parse("2016-04-01T00:00+02:00", "2016-04-02T12:00+02:00")).collect()
    assert [r["label"] for r in partial] == ["2016-04-02T00:00:00.000+02:00", "2016-04-03T00:00:00.000+02:00"]
    assert day_calendar(spark, Period.parse("2016-04-01T00:00+02:00", "2016-04-01T00:00+02:00")).count() == 0
