"""Physical plan checks: pushdown, no Python in the hot path, shuffles that do not grow with days."""

from tagrollup.functions.time import Period
from tagrollup.operators import filters, rollups
from tagrollup.plans import defaults, queries
from tagrollup.sources import tables


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_channel_and_range_reach_the_scan(spark, data_root):
    spark.conf.set("spark.sql.maxMetadataStringLength", "2000")
    try:
        plan = _plan(queries.scan_daily(spark, f"{data_root}/sf0.001"))
    finally:
        spark.conf.unset("spark.sql.maxMetadataStringLength")
    assert "PushedFilters" in plan
    pushed = plan[plan.index("PushedFilters"):]
    assert "EqualTo(channel,GDT)" in pushed and "GreaterThan(date" in pushed and "LessThanOrEqual(date" in pushed


def test_rollups_read_only_the_columns_they_need(spark, data_root):
    plan = _plan(queries.rollup_tags_period(spark, f"{data_root}/sf0.001"))
    assert "ReadSchema: struct<source:string,channel:string,date:timestamp,sum_value:double" in plan


def test_daily_rollup_shuffles_do_not_grow_with_days(spark, data_root):
    daily = tables.meter_days(spark, f"{data_root}/sf0.001")
    tags = tables.series_tags(spark, f"{data_root}/sf0.001")
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        counts = []
        for end in ("2025-11-04T00:00+01:00", "2025-12-01T00:00+01:00"):
            period = Period.parse("2025-11-01T00:00+01:00", end)
            plan = _plan(rollups.rollup_tags_daily(daily, tags, defaults.CHANNEL, period))
            counts.append(plan.count("Exchange"))
        assert counts[0] == counts[1] <= 4
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", "true")
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")


def test_feed_checks_read_split_fields_instead_of_splitting_again(spark, data_root):
    plan = _plan(queries.read_measurements(spark, f"{data_root}/sf0.001"))
    above, below = plan.split("Generate", 1)
    assert "Filter" in above and "split(" not in above
    assert "split(" in below


def test_day_end_filter_keeps_the_whole_range(spark, data_root):
    daily = tables.meter_days(spark, f"{data_root}/sf0.01")
    scanned = filters.scan_daily(daily, defaults.CHANNEL, defaults.PERIOD)
    ends = filters.filter_day_ends(scanned, defaults.PERIOD).count()
    off = filters.filter_off_grid(scanned, defaults.PERIOD).count()
    assert ends + off == scanned.count()


def test_channel_filter_reaches_the_keyed_store_scan(spark, data_root, scratch):
    from pyspark.sql import functions as F

    from tagrollup.sources import keyed

    store = keyed.daily_store(f"{scratch}/store")
    store.upsert(tables.meter_days(spark, f"{data_root}/sf0.001"))
    spark.conf.set("spark.sql.maxMetadataStringLength", "2000")
    try:
        plan = _plan(store.read(spark).where(F.col("channel") == "GDT"))
    finally:
        spark.conf.unset("spark.sql.maxMetadataStringLength")
    assert "EqualTo(channel,GDT)" in plan[plan.index("PushedFilters"):]


def test_calendar_jobs_push_the_year_to_the_scan(spark, data_root):
    for name in ("rollup_tags_monthly_year", "series_monthly_summaries"):
        plan = _plan(getattr(queries, name)(spark, f"{data_root}/sf0.001"))
        assert "GreaterThan(date" in plan and "LessThanOrEqual(date" in plan, name


def test_store_reads_of_a_period_open_only_its_days(spark, data_root, scratch):
    from tagrollup.sources import keyed

    store = keyed.daily_store(scratch)
    store.upsert(tables.meter_days(spark, f"{data_root}/sf0.001").dropDuplicates(["source", "channel", "date"]))
    period = Period.parse("2025-11-01T00:00+01:00", "2025-11-03T00:00+01:00")
    plan = _plan(store.read(spark, period))
    assert "PartitionFilters: [isnotnull(day" in plan
