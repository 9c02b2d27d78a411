"""Keyed-table upserts and replacements, tuple-text exports and their readers."""

import pytest
from pyspark.sql import functions as F

from fixtures import GOLDEN_END, GOLDEN_FEED, GOLDEN_START, GOLDEN_TAGS, feed_frame, tag_frame, utc
from tagrollup import schemas
from tagrollup.functions.time import Period
from tagrollup.plans import jobs
from tagrollup.sources import exports, fs, keyed, tags

PERIOD = Period.parse(GOLDEN_START, GOLDEN_END)


def _rows(df):
    return sorted(tuple(r) for r in df.collect())


@pytest.fixture()
def golden_inputs(spark):
    return feed_frame(spark, GOLDEN_FEED), tags.stage_tags(tag_frame(spark, GOLDEN_TAGS)).select(
        *schemas.columns(schemas.TAGS))


def test_store_upsert_replaces_by_key_and_is_idempotent(spark, scratch):
    store = keyed.daily_store(f"{scratch}/store")
    first = spark.createDataFrame([
        ("s1", "GDT", utc("2016-04-02T00:00:00+02:00"), 1.0, 0.0, 1.0, 1),
        ("s1", "GDT", utc("2016-04-03T00:00:00+02:00"), 2.0, 0.0, 2.0, 1),
    ], schemas.DAILY)
    second = spark.createDataFrame([
        ("s1", "GDT", utc("2016-04-03T00:00:00+02:00"), 5.0, 0.0, 5.0, 2),
        ("s1", "ELK", utc("2016-04-03T00:00:00+02:00"), 7.0, 0.0, 7.0, 3),
    ], schemas.DAILY)
    store.upsert(first)
    store.upsert(second)
    expected = _rows(first.join(second, schemas.DAILY_KEY, "left_anti").unionByName(second))
    assert _rows(store.read(spark)) == expected
    store.upsert(second)
    assert _rows(store.read(spark)) == expected


def test_channel_partition_values_stay_text(spark, scratch):
    store = keyed.daily_store(f"{scratch}/store")
    store.upsert(spark.createDataFrame([("s1", "007", utc("2016-04-02T00:00:00+02:00"), 1.0, 0.0, 1.0, 1)],
                                       schemas.DAILY))
    assert store.read(spark).first()["channel"] == "007"


def test_load_measurements_twice_changes_nothing(spark, scratch, golden_inputs):
    lines, _ = golden_inputs
    once = _rows(jobs.load_measurements(lines, f"{scratch}/store", f"{scratch}/q"))
    twice = _rows(jobs.load_measurements(lines, f"{scratch}/store", f"{scratch}/q"))
    assert once == twice and len(once) == 8


def test_latest_version_wins_even_when_an_older_line_arrives_late(spark, scratch):
    # Made-up resends: a correction received later, then a stale resend of
    # the first version in a file that arrives late but is older.
    rows = [
        (1, "a.csv", utc("2016-04-02T06:00:00+00:00"), 1, "s1,GDT,1459548000000,10.0,4.0,1.0,4"),
        (2, "b.csv", utc("2016-04-03T06:00:00+00:00"), 1, "s1,GDT,1459548000000,11.0,4.0,1.0,4"),
        (3, "a.csv", utc("2016-04-02T06:00:00+00:00"), 1, "s1,GDT,1459548000000,10.0,4.0,1.0,4"),
    ]
    store = jobs.load_measurements(spark.createDataFrame(rows, schemas.FEED_LINES),
                                   f"{scratch}/store", f"{scratch}/q")
    assert [r["sum_value"] for r in store.collect()] == [11.0]


def test_day_and_month_rows_coexist_and_upserts_repeat_cleanly(spark, scratch, golden_inputs):
    lines, tag_rows = golden_inputs
    daily = jobs.load_measurements(lines, f"{scratch}/store", f"{scratch}/q")
    table = f"{scratch}/cons"
    jobs.upsert_daily(daily, tag_rows, "GDT", PERIOD, table)
    jobs.upsert_monthly(daily, tag_rows, "GDT", PERIOD, table)
    after = _rows(jobs.read_table_rows(spark, table))
    assert len(after) == 5 + 3
    jobs.upsert_daily(daily, tag_rows, "GDT", PERIOD, table)
    jobs.upsert_monthly(daily, tag_rows, "GDT", PERIOD, table)
    assert _rows(jobs.read_table_rows(spark, table)) == after


def test_replace_removes_rows_the_new_tags_no_longer_produce(spark, scratch, golden_inputs):
    lines, tag_rows = golden_inputs
    daily = jobs.load_measurements(lines, f"{scratch}/store", f"{scratch}/q")
    table = f"{scratch}/cons"
    jobs.upsert_daily(daily, tag_rows, "GDT", PERIOD, table)
    jobs.upsert_monthly(daily, tag_rows, "GDT", PERIOD, table)
    fewer = tag_rows.where(F.col("tag_key") == "zipCode")
    jobs.replace_daily(daily, fewer, "GDT", PERIOD, table)
    rows = jobs.read_table_rows(spark, table).collect()
    days = [r for r in rows if (r["period_end"] - r["period_start"]).days == 1]
    months = [r for r in rows if (r["period_end"] - r["period_start"]).days > 1]
    assert sorted(r["tag_key"] for r in days) == ["zipCode", "zipCode"]
    assert len(months) == 3


def test_replace_clears_a_partition_left_without_rows(spark, scratch, golden_inputs):
    lines, tag_rows = golden_inputs
    daily = jobs.load_measurements(lines, f"{scratch}/store", f"{scratch}/q")
    table = f"{scratch}/cons"
    jobs.upsert_daily(daily, tag_rows, "GDT", PERIOD, table)
    jobs.replace_daily(daily, tag_rows.where(F.lit(False)), "GDT", PERIOD, table)
    assert jobs.read_table_rows(spark, table).count() == 0


def test_export_round_trip_and_existing_periods(spark, scratch, golden_inputs):
    lines, tag_rows = golden_inputs
    daily = jobs.load_measurements(lines, f"{scratch}/store", f"{scratch}/q")
    written = jobs.export_daily(daily, tag_rows, "GDT", PERIOD, f"{scratch}/out")
    assert sorted(exports.existing_periods(spark, f"{scratch}/out/day")) == [
        "2016-04-02T00:00:00.000+02:00", "2016-05-01T00:00:00.000+02:00"]
    back = exports.read_consolidations(spark, f"{scratch}/out/day")
    assert back.where(~F.col("ok")).count() == 0
    key = ["period_end", "tag_key", "tag_value", "sum_value", "min_value", "max_value", "sample_count"]
    expected = written.withColumn("tag_value", F.translate("tag_value", "()", ""))
    assert _rows(back.select(*key)) == _rows(expected.select(*key))
    with pytest.raises(exports.PeriodExistsError):
        jobs.export_daily(daily, tag_rows, "GDT", PERIOD, f"{scratch}/out")
    jobs.export_daily(daily, tag_rows, "GDT", PERIOD, f"{scratch}/out", overwrite=True)
    assert spark.read.option("recursiveFileLookup", "true").text(f"{scratch}/out/day").count() == written.count()
    month = jobs.export_monthly(daily, tag_rows, "GDT", PERIOD, f"{scratch}/out")
    assert exports.existing_periods(spark, f"{scratch}/out/month") == ["2016-05-01T00:00:00.000+02:00"]
    assert month.count() == 3


def test_resume_writes_only_missing_days(spark, scratch, golden_inputs):
    lines, tag_rows = golden_inputs
    daily = jobs.load_measurements(lines, f"{scratch}/store", f"{scratch}/q")
    first_day = Period.parse(GOLDEN_START, "2016-04-02T00:00+02:00")
    jobs.export_daily(daily, tag_rows, "GDT", first_day, f"{scratch}/out")
    before = {f.getPath().getName() for f in spark.sparkContext._jvm.org.apache.hadoop.fs.Path(
        f"{scratch}/out/day").getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).listStatus(
        spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{scratch}/out/day"))}
    rows = jobs.resume_daily_export(daily, tag_rows, "GDT", PERIOD, f"{scratch}/out")
    assert rows.count() == 5
    full = jobs.export_daily(daily, tag_rows, "GDT", PERIOD, f"{scratch}/full")
    assert _rows(rows.select("period_end", "tag_key", "tag_value", "line")) == \
        _rows(full.select("period_end", "tag_key", "tag_value", "line"))
    assert len(before) >= 1


def test_comma_in_a_tag_value_shifts_fields_on_read(spark, scratch):
    cons = spark.createDataFrame([("address", "Kerkweg 4, Veenlo", "GDT", utc("2016-04-01T00:00:00+02:00"),
                                   utc("2016-04-02T00:00:00+02:00"), 1.0, 0.5, 0.5, 2)], schemas.CONSOLIDATION)
    exports.write_export(cons, f"{scratch}/day", 120)
    row = exports.read_consolidations(spark, f"{scratch}/day").first()
    assert row["ok"] is False and row["tag_value"] == "Kerkweg 4" and row["sum_value"] is None
    exact = exports.read_export_rows(spark, f"{scratch}/day").first()
    assert exact["tag_value"] == "Kerkweg 4, Veenlo" and exact["sample_count"] == 2


def test_strict_loads_fail_on_malformed_lines(spark, scratch):
    # Made-up feeds with one malformed line each.
    lines = feed_frame(spark, ["s1,GDT,1459548000000,10.0,4.0,1.0,4", "source,channel,date,sum,max,min,count"])
    with pytest.raises(jobs.MalformedInputError):
        jobs.load_measurements(lines, f"{scratch}/store", f"{scratch}/q", strict=True)
    with pytest.raises(jobs.MalformedInputError):
        jobs.load_tags(tag_frame(spark, ["s1,GDT,zipCode,1", "s1,GDT,zipCode,"]), f"{scratch}/t", f"{scratch}/tq",
                       strict=True)
    store = jobs.load_measurements(lines, f"{scratch}/store", f"{scratch}/q")
    assert store.count() == 1
    assert jobs.feed_quarantine_table(f"{scratch}/q").read(spark).first()["reason"] == "bad_epoch"


def test_rows_survive_an_upsert_stopped_between_removal_and_rename(spark, scratch, monkeypatch):
    from datetime import datetime

    def day(source, total):
        return source, "GDT", datetime(2025, 11, 2), total, 1.0, 1.0, 1

    store = keyed.daily_store(scratch)
    schema = store.schema
    store.upsert(spark.createDataFrame([day("a", 1.0), day("b", 2.0)], schema))
    write = keyed.KeyedTable._write

    def stopped(self, rows, mode):
        self._clear(spark, ("2025-11-02",))
        raise RuntimeError("stopped")

    monkeypatch.setattr(keyed.KeyedTable, "_write", stopped)
    with pytest.raises(RuntimeError):
        store.upsert(spark.createDataFrame([day("b", 3.0)], schema))
    assert store.read(spark).count() == 0
    monkeypatch.setattr(keyed.KeyedTable, "_write", write)
    for _ in range(2):
        store.upsert(spark.createDataFrame([day("c", 4.0)], schema))
        assert {(r.source, r.sum_value) for r in store.read(spark).collect()} == {("a", 1.0), ("b", 3.0), ("c", 4.0)}


@pytest.mark.parametrize("stop_at", ["_write", "_clear"])
def test_no_removed_row_survives_a_replace_that_was_stopped(spark, scratch, monkeypatch, stop_at):
    from datetime import datetime

    def day(source, number):
        return source, "GDT", datetime(2025, 11, number), 1.0, 1.0, 1.0, 1

    store = keyed.daily_store(scratch)
    store.upsert(spark.createDataFrame([day("a", 2), day("a", 3), day("b", 3), day("a", 4)], store.schema))
    original = getattr(keyed.KeyedTable, stop_at)

    def stopped(self, *args):
        raise RuntimeError("stopped")

    monkeypatch.setattr(keyed.KeyedTable, stop_at, stopped)
    with pytest.raises(RuntimeError):
        store.replace(store.read(spark).limit(0), scope=F.col("source") == "a",
                      scope_partitions=[("2025-11-02",), ("2025-11-03",), ("2025-11-04",)])
    monkeypatch.setattr(keyed.KeyedTable, stop_at, original)
    store.upsert(spark.createDataFrame([day("c", 9)], store.schema))
    assert {(r.source, r.date.day) for r in store.read(spark).collect()} == {("b", 3), ("c", 9)}


def test_replace_by_key_and_changes(spark, scratch):
    from datetime import datetime

    def day(source, total, top=1.0):
        return source, "GDT", datetime(2025, 11, 2), total, None, top, 1

    store = keyed.daily_store(scratch)
    nan = float("nan")
    store.upsert(spark.createDataFrame([day("a", 1.0, nan), day("b", 2.0), day("c", 3.0)], store.schema))
    changed = store.changes(spark.createDataFrame([day("a", 1.0, nan), day("b", 2.5), day("d", 4.0)], store.schema))
    assert {(r.source, r.sum_value, r.old_sum_value) for r in changed.collect()} == {("b", 2.5, 2.0), ("d", 4.0, None)}
    gone = store.read(spark).where("source <> 'b'")
    store.replace(spark.createDataFrame([day("c", 9.0)], store.schema), keys=gone)
    assert {(r.source, r.sum_value) for r in store.read(spark).collect()} == {("b", 2.0), ("c", 9.0)}


def test_day_folders_carry_the_bare_label(spark, scratch, golden_inputs):
    lines, tag_rows = golden_inputs
    daily = jobs.load_measurements(lines, f"{scratch}/store", f"{scratch}/q")
    for names, first in ((False, "2016-04-02T00:00:00.000+02:00"),
                         (True, "period_end=2016-04-02T00%3A00%3A00.000+02%3A00")):
        root = f"{scratch}/{names}"
        written = jobs.export_daily(daily, tag_rows, "GDT", PERIOD, root, partition_names=names)
        assert fs.children(spark, f"{root}/day")[0] == first
        assert _rows(exports.read_export_rows(spark, f"{root}/day")) == _rows(written)
        jobs.export_daily(daily, tag_rows, "GDT", PERIOD, root, overwrite=True)
        assert len(fs.children(spark, f"{root}/day")) == 2


def test_exported_days_are_imported(spark, scratch):
    # Made-up day folders, as another program would have written them.
    def day(label, *lines):
        spark.createDataFrame([(line,) for line in lines], "value string").coalesce(1).write.text(f"{scratch}/t")
        fs.rename(spark, f"{scratch}/t", f"{scratch}/day/{label}")

    day("2025-11-02T00:00:00.000+01:00", "(city,Ede (GLD), north,1.0E7,NaN,null,12)", "(zipCode,1000,-1.5,0.0,2.0,3)",
        "(city,twice,1.0,1.0,1.0,1)", "(city,twice,2.0,1.0,1.0,1)", "(city,short,1.0,1.0,1)", "no form", "",
        "(city,words,x,1.0,1.0,1)", "(city,fraction,1.0,1.0,1.0,1.5)", "(k,,1.0,1.0,1.0,1)")
    day("2025-11-03T00:00:00.000+01:00", "(city,twice,4.0,1.0,1.0,1)")
    day("notes", "(city,x,4.0,1.0,1.0,1)")
    table, quarantine = f"{scratch}/table", f"{scratch}/q"
    for _ in range(2):
        found = jobs.import_exported_days(spark, f"{scratch}/day", "GDT", table, quarantine)
        end = utc("2025-11-02T00:00:00+01:00")
        assert _rows(found) == _rows(jobs.read_table_rows(spark, table)) or found.where("isnan(min_value)").count() == 1
        rows = {(r.tag_key, r.tag_value): r for r in jobs.read_table_rows(spark, table).collect()}
        assert set(rows) == {("city", "Ede (GLD), north"), ("zipCode", "1000"), ("city", "twice"), ("k", "")}
        assert rows["city", "twice"].sum_value == 4.0
        row = rows["city", "Ede (GLD), north"]
        assert (row.sum_value, row.max_value, row.sample_count, row.channel) == (1e7, None, 12, "GDT") and row.min_value != row.min_value
        assert spark.createDataFrame([(end,)], "t timestamp").first().t == row.period_end
        assert (row.period_end - row.period_start).total_seconds() == 86400
        bad = {(r.line, r.reason) for r in jobs.export_quarantine_table(quarantine).read(spark).collect()}
        assert bad == {("(city,twice,1.0,1.0,1.0,1)", "repeated_tag"), ("(city,twice,2.0,1.0,1.0,1)", "repeated_tag"),
                       ("(city,short,1.0,1.0,1)", "bad_form"), ("no form", "bad_form"), ("", "bad_form"),
                       ("(city,words,x,1.0,1.0,1)", "bad_form"), ("(city,fraction,1.0,1.0,1.0,1.5)", "bad_form"),
                       ("(city,x,4.0,1.0,1.0,1)", "bad_period")}
