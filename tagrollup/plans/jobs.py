"""End-to-end jobs: loading the feeds, consolidating and exporting.

Each job takes DataFrames and explicit output locations, builds one plan per
output and writes it; none loops over days or channels on the driver.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .. import schemas
from ..functions import time
from ..functions.time import DAY_US, Period
from ..operators import filters, rollups, versions
from ..session import checkpointed
from ..sources import exports, feed, keyed, tags as tag_text, text_files


class MalformedInputError(RuntimeError):
    """Raised by strict loads when the feed holds malformed lines."""


# ---------------------------------------------------------------- loading

def feed_quarantine_table(path: str) -> keyed.KeyedTable:
    """Malformed feed lines by the day they arrived; a load adds to its own days and rewrites nothing."""
    return keyed.arrivals(path, schemas.FEED_QUARANTINE, lambda: keyed.utc_day(F.col("received_at")))


def tag_quarantine_table(path: str, schema=schemas.TAG_QUARANTINE) -> keyed.KeyedTable:
    """Short tag lines by the export file they came with."""
    return keyed.arrivals(path, schema, lambda: F.col("file_name"))


def load_measurements(feed_lines: DataFrame, store_path: str, quarantine_path: str,
                      strict: bool = False) -> DataFrame:
    """Parse the feed, quarantine malformed lines and upsert the latest versions.

    Returns the store after the load.  Loading the same feed again changes
    nothing: the winners are the same rows and upserts replace by key.
    """
    spark = feed_lines.sparkSession
    parsed, bad = feed.split_feed(feed_lines)
    if strict and bad.take(1):
        raise MalformedInputError("the measurement feed holds malformed lines")
    feed_quarantine_table(quarantine_path).append_new(bad)
    latest = versions.latest_versions(parsed).select(*schemas.columns(schemas.DAILY))
    store = keyed.daily_store(store_path)
    store.upsert(latest)
    return store.read(spark)


def load_tags(tag_lines: DataFrame, staged_path: str, quarantine_path: str,
              strict: bool = False) -> DataFrame:
    """Stage well-formed tag lines as tuple text and quarantine the rest.

    Returns the staged rows with their line ids and staged text.
    """
    staged = tag_text.stage_tags(tag_lines)
    bad = tag_text.quarantine_tag_lines(tag_lines)
    if strict and bad.take(1):
        raise MalformedInputError("the tag feed holds lines with fewer than four fields")
    staged = checkpointed(staged)
    tag_text.write_staged_tags(staged, staged_path)
    tag_quarantine_table(quarantine_path).append_new(bad)
    return staged.select(*schemas.columns(schemas.STAGED_TAGS))


def load_measurement_files(spark: SparkSession, folder: str, store_path: str, quarantine_path: str) -> DataFrame:
    """Load a folder of upload text files into the store, as ``load_measurements`` does with a table.

    The files are read once; both the store and the quarantine take the lines from the shared scratch folder.
    """
    return load_measurements(checkpointed(text_files.read_text_files(spark, folder)), store_path, quarantine_path)


def load_tag_files(spark: SparkSession, folder: str, staged_path: str, quarantine_path: str) -> DataFrame:
    """Stage a folder of tag export text files as tuple text; short lines are quarantined with their place."""
    lines = text_files.read_text_files(spark, folder)
    staged = checkpointed(tag_text.stage_tags(lines, "file_name", "line_no"))
    tag_text.write_staged_tags(staged, staged_path)
    tag_quarantine_table(quarantine_path, schemas.TAG_FILE_QUARANTINE).append_new(
        tag_text.quarantine_tag_lines(lines, "line_no"))
    return staged.select("file_name", "line_no", *schemas.columns(schemas.TAGS), "staged_line")


# ---------------------------------------------------------------- consolidation sinks

def export_daily(daily: DataFrame, tags: DataFrame, channel: str, period: Period, root: str,
                 **options: bool) -> DataFrame:
    """Write each day's per-tag summaries under ``root/day``, one folder per day end.

    ``options`` are those of :func:`exports.write_export`.
    """
    cons = rollups.rollup_tags_daily(daily, tags, channel, period)
    return exports.write_export(cons, f"{root.rstrip('/')}/day", period.offset_minutes, **options)


def export_monthly(daily: DataFrame, tags: DataFrame, channel: str, period: Period, root: str,
                   **options: bool) -> DataFrame:
    """Write the range's per-tag summaries under ``root/month``, in a folder named by its end."""
    cons = rollups.rollup_tags_period(daily, tags, channel, period)
    return exports.write_export(cons, f"{root.rstrip('/')}/month", period.offset_minutes, **options)


def resume_daily_export(daily: DataFrame, tags: DataFrame, channel: str, period: Period, root: str) -> DataFrame:
    """Write only the days whose folder is missing; return every line under ``root/day``."""
    spark = daily.sparkSession
    export_daily(daily, tags, channel, period, root, skip_existing=True)
    return exports.read_export_rows(spark, f"{root.rstrip('/')}/day")


def export_quarantine_table(path: str) -> keyed.KeyedTable:
    return keyed.keyed_rows(path, schemas.EXPORT_QUARANTINE, ["folder", "line", "reason"], "line")


def import_exported_days(spark: SparkSession, folder: str, channel: str, table_path: str,
                         quarantine_path: str) -> DataFrame:
    """Upsert the day folders of an export into the consolidation table; return the rows imported.

    Exports don't name their channel, so it is given.  Lines that can't be
    read go to a quarantine, each text once with its number of copies, so
    importing the same folder again changes nothing.
    """
    lines = checkpointed(exports.classify_export(spark, folder))
    day_folder = F.concat(F.lit(f"{folder.rstrip('/')}/"), "label").alias("folder")
    bad = lines.where(F.col("reason").isNotNull()).groupBy(day_folder, "line", "reason").agg(F.count("*").alias("copies"))
    export_quarantine_table(quarantine_path).upsert(bad)
    rows = (lines.where(F.col("reason").isNull()).withColumn("channel", F.lit(channel))
            .withColumn("period_start", time.day_start(F.col("period_end"))))
    return keyed.consolidation_table(table_path).upsert(rows.select(*schemas.columns(schemas.CONSOLIDATION)))


def migrate_consolidations(rows: DataFrame, table_path: str) -> DataFrame:
    """Upsert an older consolidation table, with its columns ``key, value, channel, start, end, sum, min, max, counter``.

    Its bounds are ISO-8601 text, and rows that span exactly 24 hours hold
    their minimum and maximum the wrong way round; both are put right.  A
    row whose bounds can't be read fails the job before anything is written.
    """
    start, end = time.parse_label(F.col("start")), time.parse_label(F.col("end"))
    placed = checkpointed(rows.withColumns({"period_start": start, "period_end": end}))
    if placed.where(F.col("period_start").isNull() | F.col("period_end").isNull()).take(1):
        raise MalformedInputError("the table holds rows whose start or end is no ISO-8601 instant")
    is_day = time.micros(F.col("period_end")) - time.micros(F.col("period_start")) == DAY_US
    return keyed.consolidation_table(table_path).upsert(placed.select(
        F.col("key").alias("tag_key"), F.col("value").alias("tag_value"), "channel", "period_start", "period_end",
        F.col("sum").alias("sum_value"), F.when(is_day, F.col("max")).otherwise(F.col("min")).alias("min_value"),
        F.when(is_day, F.col("min")).otherwise(F.col("max")).alias("max_value"), F.col("counter").alias("sample_count")))


def upsert_daily(daily: DataFrame, tags: DataFrame, channel: str, period: Period, table_path: str) -> DataFrame:
    """Upsert each day's per-tag summaries, with their bounds, into the consolidation table."""
    cons = rollups.rollup_tags_daily(daily, tags, channel, period)
    return keyed.consolidation_table(table_path).upsert(cons)


def upsert_monthly(daily: DataFrame, tags: DataFrame, channel: str, period: Period, table_path: str) -> DataFrame:
    """Upsert the range's per-tag summaries, with the range bounds, into the consolidation table."""
    cons = rollups.rollup_tags_period(daily, tags, channel, period)
    return keyed.consolidation_table(table_path).upsert(cons)


def backfill_local_days(daily: DataFrame, tags: DataFrame, year: int, table_path: str) -> DataFrame:
    """Upsert per-tag summaries of every channel and local day of a year in one run."""
    cons = rollups.rollup_tags_local_days(daily, tags, year)
    return keyed.consolidation_table(table_path).upsert(cons)


def _day_rows_of(channel: str, period: Period):
    end_us = time.micros(F.col("period_end"))
    return ((F.col("channel") == F.lit(channel))
            & (F.col("period_end") > period.start_literal()) & (F.col("period_end") <= period.end_literal())
            & (F.pmod(end_us - F.lit(period.start_us), F.lit(DAY_US)) == 0)
            & (time.micros(F.col("period_start")) == end_us - F.lit(DAY_US)))


def _day_partitions(period: Period) -> list[tuple[str]]:
    """Consolidation partitions of the range's day ends (from the calendar, not the data)."""
    ends = (period.start_us + i * DAY_US for i in range(1, period.day_count + 1))
    return keyed.day_partitions([us for us in ends if us <= period.end_us])


def read_day_rows(spark: SparkSession, table_path: str, channel: str, period: Period) -> DataFrame:
    """The consolidation table's day rows of one channel and range."""
    return keyed.consolidation_table(table_path).read(spark, period).where(_day_rows_of(channel, period))


def _replace_day_rows(cons: DataFrame, channel: str, period: Period, table_path: str) -> DataFrame:
    return keyed.consolidation_table(table_path).replace(
        cons, scope=_day_rows_of(channel, period), scope_partitions=_day_partitions(period))


def replace_daily(daily: DataFrame, tags: DataFrame, channel: str, period: Period, table_path: str) -> DataFrame:
    """Recompute a range's day rows and make them the only day rows of that range.

    Rows the current tags no longer produce are removed; rows of other
    periods (such as the range itself) or other channels stay.
    """
    return _replace_day_rows(rollups.rollup_tags_daily(daily, tags, channel, period), channel, period, table_path)


def restate_daily(daily: DataFrame, tag_exports: DataFrame, channel: str, period: Period, table_path: str) -> DataFrame:
    """Replace a range's day rows with those that the tags valid on each day give.

    ``tag_exports`` holds dated full exports; see :func:`rollups.rollup_valid_tags_daily`.
    """
    cons = rollups.rollup_valid_tags_daily(daily, tag_exports, channel, period)
    return _replace_day_rows(cons, channel, period, table_path)


def load_and_refresh(feed_lines: DataFrame, tags: DataFrame, channel: str, period: Period, store_path: str,
                     quarantine_path: str, table_path: str) -> DataFrame:
    """Load the feed, and bring the consolidation table's day rows of one channel and range up to date.

    Only rows behind which a summary was added or altered are computed anew
    and upserted.  Returns them with their earlier and new totals
    (``old_*`` is null where the table had no such row) and the number of
    sources that changed.  The table is written before the store, so a job that
    was stopped finds the same changes when it runs again.
    """
    spark = feed_lines.sparkSession
    parsed, bad = feed.split_feed(feed_lines)
    feed_quarantine_table(quarantine_path).append_new(bad)
    store, table = keyed.daily_store(store_path), keyed.consolidation_table(table_path)
    table.finish_pending(spark)
    latest = versions.latest_versions(parsed).select(*schemas.columns(schemas.DAILY))
    changed = checkpointed(store.changes(latest))
    behind = filters.filter_day_ends(filters.scan_daily(changed, channel, period), period).withColumnRenamed("date", "period_end")
    touched = checkpointed(behind.join(rollups.clean_tags(tags).distinct(), schemas.SERIES)
                           .groupBy(*schemas.CONSOLIDATION_KEY).agg(F.count_distinct("source").alias("changed_series")))
    loaded = (store.read(spark, period).join(changed, schemas.DAILY_KEY, "left_anti")
              .unionByName(changed.select(*store.columns)))
    new = checkpointed(rollups.recompute(loaded, tags, touched))
    key, report = schemas.CONSOLIDATION_KEY, touched
    for age, rows in (("old", table.read(spark, period)), ("new", new)):
        report = report.join(rows.select(*key, F.col("sum_value").alias(f"{age}_sum"),
                                         F.col("sample_count").alias(f"{age}_count")), key, "left")
    report = checkpointed(report.select("tag_key", "tag_value", "channel", "period_end", "old_sum", "new_sum",
                                        "old_count", "new_count", "changed_series"))
    table.upsert(new)
    store.upsert(changed)
    return report


def erase_source(spark: SparkSession, source: str, store_path: str, tags_path: str, table_path: str) -> DataFrame:
    """Remove one connection, all its channels, from the store, the tags and the consolidations it is part of.

    Consolidation rows that it contributed to are computed anew from the
    other series, or go if there are none; all others stay as they are.
    Returns the consolidation table afterwards.  The table is put right
    first and the tags go last, so a job that was stopped can run again to
    its end; erasing a source that is absent changes nothing.
    """
    store, tags, table = keyed.daily_store(store_path), keyed.tag_table(tags_path), keyed.consolidation_table(table_path)
    for place in (store, tags, table):
        place.finish_pending(spark)
    its_own = F.col("source") == F.lit(source)
    facts, its_tags = store.read(spark).where(its_own), tags.read(spark).where(its_own)
    rows = table.read(spark).select(*schemas.CONSOLIDATION_KEY)
    periods = rollups.facts_in_periods(facts, rows).select("channel", "period_start", "period_end").distinct()
    touched = checkpointed(rows.join(rollups.clean_tags(its_tags).select(*schemas.TAG, "channel").distinct(),
                                     [*schemas.TAG, "channel"], "left_semi")
                           .join(periods, ["channel", "period_start", "period_end"], "left_semi"))
    span = touched.agg(F.min(time.micros(F.col("period_start"))), F.max(time.micros(F.col("period_end")))).first()
    if span[0] is not None:
        others = store.read(spark, Period.between(*span)).where(~its_own)
        table.replace(rollups.recompute(others, tags.read(spark).where(~its_own), touched), keys=touched)
    for place, erased in ((store, facts), (tags, its_tags)):
        place.replace(erased.limit(0), scope=its_own,
                      scope_partitions=place.touched_partitions(place.with_partitions(erased)))
    return table.read(spark)


def consolidate_from_feed(feed_lines: DataFrame, tags: DataFrame, channel: str, period: Period,
                          store_path: str, quarantine_path: str, table_path: str) -> DataFrame:
    """Load the feed into the store, then upsert the daily consolidation from the new store."""
    load_measurements(feed_lines, store_path, quarantine_path)
    store = keyed.daily_store(store_path).read(feed_lines.sparkSession, period)
    return upsert_daily(store, tags, channel, period, table_path)


def read_table_rows(spark: SparkSession, table_path: str) -> DataFrame:
    return keyed.consolidation_table(table_path).read(spark)


def lookup(spark: SparkSession, root: str, tag_key: str = "zipCode") -> DataFrame:
    """Every exported daily line of one tag key, typed and tied to its day."""
    return exports.lookup_consolidations(spark, f"{root.rstrip('/')}/day", tag_key)


def tag_value_history(spark: SparkSession, root: str, tag_value: str, tag_key: str = "zipCode") -> DataFrame:
    """One tag value's exported daily summaries, ordered in time."""
    rows = lookup(spark, root, tag_key).where(F.col("tag_value") == F.lit(tag_value))
    return rows.select("period_end", "tag_value", "sum_value", "min_value", "max_value",
                       "sample_count").orderBy("period_end")

