"""Keeping the consolidation table right after loads, tag changes and erasures."""

import random
from datetime import datetime, timedelta, timezone

import pytest
from pyspark.sql import functions as F

from fixtures import utc
from tagrollup import schemas
from tagrollup.functions.time import Period
from tagrollup.operators import rollups
from tagrollup.plans import jobs
from tagrollup.sources import keyed

PERIOD = Period.parse("2025-11-01T00:00+01:00", "2025-11-06T00:00+01:00")


def end(day, hour=0):
    return utc(f"2025-11-{day:02d}T{hour:02d}:00:00+01:00")


def by_tag_and_day(rows):
    return {(r.tag_value, r.period_end.replace(tzinfo=timezone.utc)): r for r in rows}


def summaries(rows):
    return sorted((tuple(round(v, 6) if isinstance(v, float) else v for v in r) for r in rows), key=str)


@pytest.fixture()
def made_up(spark):
    """Made-up summaries and tags; one source has many tags, some of them repeated."""
    rng = random.Random(8)
    daily = [(f"s{s}", channel, end(day, hour), float(rng.randint(-9, 99)), float(rng.randint(0, 9)), float(rng.randint(10, 99)), 24)
             for s in range(6) for channel in ("GDT", "ELK") for day in range(1, 9) for hour in (0, 12) if rng.random() < 0.7]
    tags = [(f"s{s}", channel, key, f"v{rng.randint(0, 3)}") for s in range(6) for channel in ("GDT", "ELK")
            for key in ("zipCode", "city", "asset") for _ in range(2)]
    tags += [("s0", "GDT", "kind", "only"), ("s1", "GDT", "kind", "channel"), ("absent", "GDT", "kind", "only")]
    return spark.createDataFrame(daily, schemas.DAILY), spark.createDataFrame(tags, schemas.TAGS)


def feed_of(spark, rows):
    """Made-up feed lines (source, channel, date, sum, min, max, count)."""
    lines = [(i, "new.csv", end(20), i, f"{s},{c},{int(at.timestamp() * 1000)},{total},{top},{low},{n}")
             for i, (s, c, at, total, low, top, n) in enumerate(rows)]
    return spark.createDataFrame([*lines, (99, "new.csv", end(20), 99, "broken")], schemas.FEED_LINES)


def test_a_load_refreshes_just_the_rows_it_changed(spark, scratch):
    daily = [("a", "GDT", end(2), 1.0, 1.0, 1.0, 1), ("b", "GDT", end(2), 10.0, 5.0, 5.0, 1), ("b", "GDT", end(3), 20.0, 5.0, 5.0, 1)]
    tags = spark.createDataFrame([("a", "GDT", "zipCode", "x"), ("b", "GDT", "zipCode", "x"), ("b", "GDT", "zipCode", "y"),
                                  ("b", "GDT", "zipCode", "y"), ("c", "GDT", "zipCode", "z"), ("a", "GDT", "asset", "x")], schemas.TAGS)
    store, table = f"{scratch}/store", f"{scratch}/table"
    keyed.daily_store(store).upsert(spark.createDataFrame(daily, schemas.DAILY))
    jobs.upsert_daily(keyed.daily_store(store).read(spark), tags, "GDT", PERIOD, table)
    # A stale row shows whether rows that no change touches are left alone.
    stale = [("zipCode", "x", "GDT", end(2), end(3), -1.0, -1.0, -1.0, 1)]
    keyed.consolidation_table(table).upsert(spark.createDataFrame(stale, schemas.CONSOLIDATION))
    lines = feed_of(spark, [("a", "GDT", end(2), 3.0, 1.0, 1.0, 1), ("b", "GDT", end(3), 20.0, 5.0, 5.0, 1),
                            ("b", "GDT", end(4), 7.0, 5.0, 5.0, 2), ("b", "GDT", end(2, 12), 7.0, 5.0, 5.0, 2),
                            ("c", "GDT", end(4), 1.0, 1.0, 1.0, 1), ("c", "ELK", end(4), 1.0, 1.0, 1.0, 1), ("c", "GDT", end(9), 1.0, 1.0, 1.0, 1)])
    found = by_tag_and_day(jobs.load_and_refresh(lines, tags, "GDT", PERIOD, store, f"{scratch}/q", table).collect())
    assert {k: tuple(r)[4:] for k, r in found.items()} == {
        ("x", end(2)): (11.0, 13.0, 2, 2, 1), ("x", end(4)): (None, 7.0, None, 2, 1),
        ("y", end(4)): (None, 14.0, None, 4, 1), ("z", end(4)): (None, 1.0, None, 1, 1)}
    after = by_tag_and_day(jobs.read_table_rows(spark, table).collect())
    assert after["x", end(3)].sum_value == -1.0 and after["x", end(2)].sum_value == 13.0
    assert keyed.daily_store(store).read(spark).count() == 8
    assert jobs.load_and_refresh(lines, tags, "GDT", PERIOD, store, f"{scratch}/q", table).count() == 0


def test_the_refreshed_table_equals_a_new_one(spark, scratch, made_up):
    daily, tags = made_up
    store, table = f"{scratch}/store", f"{scratch}/table"
    keyed.daily_store(store).upsert(daily)
    jobs.upsert_daily(daily, tags, "GDT", PERIOD, table)
    changed = [(r.source, r.channel, r.date.replace(tzinfo=timezone.utc), r.sum_value + 1, r.min_value, r.max_value, 24)
               for r in daily.where("source in ('s1', 's4')").collect()]
    jobs.load_and_refresh(feed_of(spark, changed), tags, "GDT", PERIOD, store, f"{scratch}/q", table)
    expected = rollups.rollup_tags_daily(keyed.daily_store(store).read(spark), tags, "GDT", PERIOD)
    assert summaries(jobs.read_table_rows(spark, table).collect()) == summaries(expected.collect())


def test_a_refresh_that_stops_before_the_load_finds_its_changes_again(spark, scratch, made_up, monkeypatch):
    daily, tags = made_up
    store, table = keyed.daily_store(f"{scratch}/store"), f"{scratch}/table"
    store.upsert(daily)
    jobs.upsert_daily(daily, tags, "GDT", PERIOD, table)
    lines = feed_of(spark, [("s1", "GDT", end(2), 1000.0, 1.0, 1.0, 1)])
    replace = keyed.KeyedTable.replace

    def stopped(self, *args, **options):
        if self.path == store.path:
            raise RuntimeError("stopped")
        return replace(self, *args, **options)

    monkeypatch.setattr(keyed.KeyedTable, "replace", stopped)
    with pytest.raises(RuntimeError):
        jobs.load_and_refresh(lines, tags, "GDT", PERIOD, store.path, f"{scratch}/q", table)
    monkeypatch.setattr(keyed.KeyedTable, "replace", replace)
    assert jobs.load_and_refresh(lines, tags, "GDT", PERIOD, store.path, f"{scratch}/q", table).count() > 0
    expected = rollups.rollup_tags_daily(store.read(spark), tags, "GDT", PERIOD)
    assert summaries(jobs.read_table_rows(spark, table).collect()) == summaries(expected.collect())


def test_days_are_restated_with_the_tags_valid_then(spark, scratch):
    daily = spark.createDataFrame([("a", "GDT", end(day), float(day), 1.0, 2.0, 1) for day in (2, 3, 4, 5)]
                                  + [("b", "GDT", end(day), 100.0, 0.0, 3.0, 1) for day in (3, 5)]
                                  + [("a", "GDT", end(4, 12), 7.0, 1.0, 2.0, 1)], schemas.DAILY)
    exports = spark.createDataFrame(
        [(end(3), "a", "GDT", "city", "old"), (end(3), "a", "GDT", "city", "old"), (end(3), "b", "GDT", "city", "old"),
         (end(4, 1), "a", "GDT", "city", "new"), (end(4, 1), "a", "GDT", "asset", "new"),  # b is missing here
         (end(9), "a", "GDT", "city", "later")], schemas.TAG_EXPORTS)
    table = keyed.consolidation_table(f"{scratch}/table")
    other = [("city", "today", "GDT", end(1), end(2), 1.0, 1.0, 1.0, 1), ("city", "today", "ELK", end(1), end(2), 1.0, 1.0, 1.0, 1),
             ("city", "today", "GDT", end(1), end(6), 1.0, 1.0, 1.0, 1), ("city", "today", "GDT", end(7), end(8), 1.0, 1.0, 1.0, 1)]
    table.upsert(spark.createDataFrame(other, schemas.CONSOLIDATION))
    jobs.restate_daily(daily, exports, "GDT", PERIOD, table.path)
    rows = jobs.read_day_rows(spark, table.path, "GDT", PERIOD).collect()
    assert {k: (r.sum_value, r.min_value, r.max_value, r.sample_count) for k, r in by_tag_and_day(rows).items()} == {
        ("old", end(3)): (106.0, 0.0, 3.0, 3), ("old", end(4)): (8.0, 1.0, 2.0, 2), ("new", end(5)): (5.0, 1.0, 2.0, 1)}
    assert table.read(spark).where("tag_value = 'today'").count() == 3


def test_an_erased_source_leaves_no_trace(spark, scratch, made_up):
    daily, tags = made_up
    store, tag_table, table = f"{scratch}/store", f"{scratch}/tags", f"{scratch}/table"
    keyed.daily_store(store).upsert(daily)
    keyed.tag_table(tag_table).upsert(tags)

    def consolidated(without):
        kept, theirs = daily.where(F.col("source") != without), tags.where(F.col("source") != without)
        both = [rollup(kept, theirs, channel, PERIOD) for channel in ("GDT", "ELK")
                for rollup in (rollups.rollup_tags_daily, rollups.rollup_tags_period)]
        return both[0].union(both[1]).union(both[2]).union(both[3])

    keyed.consolidation_table(table).upsert(consolidated("nobody"))
    before = summaries(consolidated("nobody").collect())
    for source, left in (("S0", before), ("absent ", before), ("s0", None), ("s0", None)):
        found = jobs.erase_source(spark, source, store, tag_table, table)
        assert summaries(found.collect()) == (left or summaries(consolidated("s0").collect()))
    assert sorted(map(tuple, keyed.daily_store(store).read(spark).collect())) == sorted(map(tuple, daily.where("source <> 's0'").collect()))
    assert sorted(map(tuple, keyed.tag_table(tag_table).read(spark).collect())) == sorted(map(tuple, tags.where("source <> 's0'").collect()))


def test_recomputing_all_rows_equals_the_rollups(spark, made_up):
    daily, tags = made_up
    rows = rollups.rollup_tags_daily(daily, tags, None, PERIOD).union(rollups.rollup_tags_period(daily, tags, "GDT", PERIOD))
    assert summaries(rollups.recompute(daily, tags, rows).collect()) == summaries(rows.collect())
    one = rows.orderBy("tag_value", "period_end").limit(1)
    assert rollups.recompute(daily, tags, one).count() == 1


def test_periods_between_instants():
    start = datetime(2025, 11, 1, tzinfo=timezone.utc)
    assert Period.between(int(start.timestamp()) * 10**6, int(start.timestamp()) * 10**6 + 1).end == start + timedelta(microseconds=1)
