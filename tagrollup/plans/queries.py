"""The packaged queries: each reads a folder of tables and returns one DataFrame.

Every function takes ``(spark, tables_dir)``, reads the tables it needs from
``<tables_dir>/<name>.parquet`` and runs one of the library's jobs with the
standard parameters of :mod:`tagrollup.plans.defaults`.  Jobs that write
put their output in a fresh folder under the session's shared checkpoint
location.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .. import schemas
from ..functions import time
from ..operators import approx, completion, filters, outliers, profiles, rollups, spellings, tag_history
from ..session import configure, scratch_path
from ..sources import feed, tables, tags as tag_text
from . import defaults, jobs


def _inputs(spark: SparkSession, tables_dir: str, *names: str) -> list[DataFrame]:
    configure(spark)
    return [tables.read_table(spark, tables_dir, n) for n in names]


# ---------------------------------------------------------------- the measurement feed

def read_measurements(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every well-formed feed line as a typed daily summary, with its file and arrival."""
    (lines,) = _inputs(spark, tables_dir, "feed_lines")
    return feed.read_measurements(lines)


def quarantine_feed_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Set every malformed feed line aside in a quarantine table, with the first check it fails."""
    (lines,) = _inputs(spark, tables_dir, "feed_lines")
    quarantine = jobs.feed_quarantine_table(scratch_path(spark, "quarantine"))
    return quarantine.append_new(feed.quarantine_feed_lines(lines)).drop("received_at")


def quarantine_reasons_per_file(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Malformed feed lines per upload file and reason, to route repairs to the sender."""
    (lines,) = _inputs(spark, tables_dir, "feed_lines")
    return profiles.quarantine_reasons_per_file(feed.quarantine_feed_lines(lines))


def feed_file_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per upload file: arrival, lines, malformed lines, sources and the dates covered."""
    (lines,) = _inputs(spark, tables_dir, "feed_lines")
    return profiles.feed_file_summary(feed.parse_outcomes(lines))


def feed_lines_per_source(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Well-formed lines per source and their share of the feed, exposing flooding sources."""
    (lines,) = _inputs(spark, tables_dir, "feed_lines")
    return profiles.feed_lines_per_source(feed.read_measurements(lines))


def approx_heavy_sources_in_feed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sources above one percent of the feed, found in one pass with a small sketch."""
    (lines,) = _inputs(spark, tables_dir, "feed_lines")
    return approx.approx_heavy_sources(feed.read_measurements(lines), defaults.HEAVY_SHARE)


# ---------------------------------------------------------------- the tag feed

def quarantine_tag_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Tag lines that cannot be staged because fewer than four fields remain."""
    (lines,) = _inputs(spark, tables_dir, "tag_lines")
    return tag_text.quarantine_tag_lines(lines)


def load_tags(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stage the tag feed as tuple text (quarantining short lines); returns the staged rows."""
    (lines,) = _inputs(spark, tables_dir, "tag_lines")
    out = scratch_path(spark, "load-tags")
    return jobs.load_tags(lines, f"{out}/staged", f"{out}/quarantine")


def tag_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Tags present only in the staged tags or only in the newer tag feed."""
    staged, lines = _inputs(spark, tables_dir, "series_tags", "tag_lines")
    return profiles.tag_changes(staged, tag_text.stage_tags(lines))


def repeated_tags(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Staged tag rows occurring more than once, which inflate every sum and count they join."""
    (tags,) = _inputs(spark, tables_dir, "series_tags")
    return profiles.repeated_tags(tags)


def tag_key_catalog(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per tag key: distinct values, series, rows and the longest value."""
    (tags,) = _inputs(spark, tables_dir, "series_tags")
    return profiles.tag_key_catalog(tags)


def clean_tags(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Staged tags without the excluded key (asset) and value (channel)."""
    (tags,) = _inputs(spark, tables_dir, "series_tags")
    return rollups.clean_tags(tags)


# ---------------------------------------------------------------- the daily store

def scan_daily(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Gas summaries whose period ends in November 2025 at +01:00, every stamp included."""
    (daily,) = _inputs(spark, tables_dir, "meter_days")
    return filters.scan_daily(daily, defaults.CHANNEL, defaults.PERIOD)


def day_end_facts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The scanned summaries stamped exactly on a day end of the range."""
    (daily,) = _inputs(spark, tables_dir, "meter_days")
    return filters.filter_day_ends(filters.scan_daily(daily, defaults.CHANNEL, defaults.PERIOD), defaults.PERIOD)


def off_grid_facts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The scanned summaries that count toward the range but toward no single day."""
    (daily,) = _inputs(spark, tables_dir, "meter_days")
    return filters.filter_off_grid(filters.scan_daily(daily, defaults.CHANNEL, defaults.PERIOD), defaults.PERIOD)


def format_period_labels(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each stored period end rendered as ISO-8601 text at +01:00."""
    (daily,) = _inputs(spark, tables_dir, "meter_days")
    dates = daily.select("date").distinct()
    return dates.select("date", time.iso_label(F.col("date"), defaults.PERIOD.offset_minutes).alias("label"))


def validate_daily_store(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per stored summary and law it breaks."""
    (daily,) = _inputs(spark, tables_dir, "meter_days")
    return profiles.validate_daily_store(daily)


def series_coverage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per stored series: rows, span, empty and NaN rows, and the merged count."""
    (daily,) = _inputs(spark, tables_dir, "meter_days")
    return profiles.series_coverage(daily)


def stamp_alignment_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per series, how many stamps are local midnights, UTC midnights, local noons or other."""
    (daily,) = _inputs(spark, tables_dir, "meter_days")
    return profiles.stamp_alignment_profile(daily)


def missing_days_per_series(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Days inside each series' span of day-end facts that have no fact."""
    (daily,) = _inputs(spark, tables_dir, "meter_days")
    return profiles.missing_days(daily, defaults.CHANNEL, defaults.PERIOD)


def merge_summaries_by_channel_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All sources merged into one summary per channel and period end."""
    (daily,) = _inputs(spark, tables_dir, "meter_days")
    return rollups.merge_summaries(daily, ["channel", "date"])


def rollup_series_period(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The range's gas summaries merged into one summary per series."""
    (daily,) = _inputs(spark, tables_dir, "meter_days")
    return rollups.rollup_series_period(daily, defaults.CHANNEL, defaults.PERIOD)


def series_monthly_summaries(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every series merged per local calendar month of 2025."""
    (daily,) = _inputs(spark, tables_dir, "meter_days")
    return rollups.series_monthly_summaries(daily, defaults.YEAR)


# ---------------------------------------------------------------- store and tags

def untagged_series(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored series that no tag row describes, which every tag rollup drops."""
    daily, tags = _inputs(spark, tables_dir, "meter_days", "series_tags")
    return profiles.untagged_series(daily, tags)


def orphan_tags(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Tagged series without stored summaries, whose tags never contribute."""
    daily, tags = _inputs(spark, tables_dir, "meter_days", "series_tags")
    return profiles.orphan_tags(daily, tags)


def tagged_facts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each scanned summary paired with every kept tag row of its series."""
    daily, tags = _inputs(spark, tables_dir, "meter_days", "series_tags")
    return rollups.tagged_facts(daily, tags, defaults.CHANNEL, defaults.PERIOD)


def rollup_tags_daily(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per tag value and day of the range, the merged gas summary of day-end facts."""
    daily, tags = _inputs(spark, tables_dir, "meter_days", "series_tags")
    return rollups.rollup_tags_daily(daily, tags, defaults.CHANNEL, defaults.PERIOD)


def rollup_tags_period(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per tag value, the merged gas summary of the whole range, every stamp included."""
    daily, tags = _inputs(spark, tables_dir, "meter_days", "series_tags")
    return rollups.rollup_tags_period(daily, tags, defaults.CHANNEL, defaults.PERIOD)


def rollup_tags_all_channels_daily(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The daily per-tag rollup of the range for every channel at once."""
    daily, tags = _inputs(spark, tables_dir, "meter_days", "series_tags")
    return rollups.rollup_tags_daily(daily, tags, None, defaults.PERIOD)


def consolidate_days_and_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Day rows and range rows together, as the consolidation table holds them."""
    daily, tags = _inputs(spark, tables_dir, "meter_days", "series_tags")
    days = rollups.rollup_tags_daily(daily, tags, defaults.CHANNEL, defaults.PERIOD)
    month = rollups.rollup_tags_period(daily, tags, defaults.CHANNEL, defaults.PERIOD)
    return days.unionByName(month)


def rollup_tags_monthly_year(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per tag value, channel and local calendar month of 2025, the merged summary."""
    daily, tags = _inputs(spark, tables_dir, "meter_days", "series_tags")
    return rollups.rollup_tags_monthly(daily, tags, defaults.YEAR)


def rollup_tag_pairs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per combination of zip code and segment, the merged gas summary of the range."""
    daily, tags = _inputs(spark, tables_dir, "meter_days", "series_tags")
    first, second = defaults.PAIR_KEYS
    return rollups.rollup_tag_pairs(daily, tags, defaults.CHANNEL, defaults.PERIOD, first, second,
                                    "zip_code", "segment")


def reconcile_days_to_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per tag value, the range total next to the sum of its day totals and the gap."""
    daily, tags = _inputs(spark, tables_dir, "meter_days", "series_tags")
    return rollups.reconcile_days_to_range(daily, tags, defaults.CHANNEL, defaults.PERIOD)


def top_tag_values(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten zip codes with the largest gas volume over the range."""
    daily, tags = _inputs(spark, tables_dir, "meter_days", "series_tags")
    period = filters.filter_tag_key(
        rollups.rollup_tags_period(daily, tags, defaults.CHANNEL, defaults.PERIOD), defaults.LOOKUP_KEY)
    return rollups.top_values(period, defaults.TOP_K)


def mean_reading_per_tag(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per tag value, the average reading over the range from its merged summary."""
    daily, tags = _inputs(spark, tables_dir, "meter_days", "series_tags")
    period = rollups.rollup_tags_period(daily, tags, defaults.CHANNEL, defaults.PERIOD)
    mean = F.when(F.col("sample_count") != 0, F.col("sum_value") / F.col("sample_count").cast("double"))
    return period.select("tag_key", "tag_value", "channel", mean.alias("mean_reading"), "sample_count")


def series_per_tag_value(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per tag value, the series behind it and the tag rows that multiply them."""
    daily, tags = _inputs(spark, tables_dir, "meter_days", "series_tags")
    return profiles.series_per_tag_value(daily, tags, defaults.CHANNEL, defaults.PERIOD)


def approx_series_per_tag_value(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per tag value, an estimate of the series behind it."""
    daily, tags = _inputs(spark, tables_dir, "meter_days", "series_tags")
    return approx.approx_series_per_tag_value(daily, tags, defaults.CHANNEL, defaults.PERIOD)


def approx_daily_sum_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per zip code, estimated median and 90th percentile of daily gas volumes."""
    daily, tags = _inputs(spark, tables_dir, "meter_days", "series_tags")
    return approx.approx_daily_sum_quantiles(daily, tags, defaults.CHANNEL, defaults.PERIOD, defaults.LOOKUP_KEY)


def consolidate_unified_tags(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per-tag daily summaries with all spellings of a tag value under the usual one."""
    daily, tags = _inputs(spark, tables_dir, "meter_days", "series_tags")
    return spellings.rollup_unified_tags_daily(daily, tags, defaults.CHANNEL, defaults.PERIOD)


def reconcile_tag_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How much of the channel's volume each tag key covers, and how much it counts more than once."""
    daily, tags = _inputs(spark, tables_dir, "meter_days", "series_tags")
    return rollups.reconcile_tag_keys(daily, tags, defaults.CHANNEL, defaults.PERIOD)


def explain_missing_days(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every missing day of a series, and whether the feed can fill it."""
    daily, lines = _inputs(spark, tables_dir, "meter_days", "feed_lines")
    missing = profiles.missing_days(daily, defaults.CHANNEL, defaults.PERIOD)
    return profiles.explain_missing_days(missing, feed.line_subjects(lines))


def flag_unusual_days(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Summaries that stand far out from the same series' last four weeks."""
    (daily,) = _inputs(spark, tables_dir, "meter_days")
    return outliers.flag_unusual_days(daily, defaults.CHANNEL, defaults.PERIOD)


def complete_daily_sums(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every series' daily sums with its missing days estimated between measured ones."""
    (daily,) = _inputs(spark, tables_dir, "meter_days")
    return completion.complete_daily_sums(daily, defaults.CHANNEL, defaults.PERIOD)


# ---------------------------------------------------------------- writing jobs

def export_daily_consolidations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write each day's per-tag summaries as tuple text; returns the lines written."""
    daily, tags = _inputs(spark, tables_dir, "meter_days", "series_tags")
    root = scratch_path(spark, "export")
    return jobs.export_daily(daily, tags, defaults.CHANNEL, defaults.PERIOD, root)


def export_monthly_consolidation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the range's per-tag summaries as tuple text; returns the lines written."""
    daily, tags = _inputs(spark, tables_dir, "meter_days", "series_tags")
    root = scratch_path(spark, "export")
    return jobs.export_monthly(daily, tags, defaults.CHANNEL, defaults.PERIOD, root)


def upsert_daily_consolidations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Upsert each day's per-tag summaries into a consolidation table; returns them."""
    daily, tags = _inputs(spark, tables_dir, "meter_days", "series_tags")
    return jobs.upsert_daily(daily, tags, defaults.CHANNEL, defaults.PERIOD, scratch_path(spark, "cons"))


def upsert_monthly_consolidation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Upsert the range's per-tag summaries into a consolidation table; returns them."""
    daily, tags = _inputs(spark, tables_dir, "meter_days", "series_tags")
    return jobs.upsert_monthly(daily, tags, defaults.CHANNEL, defaults.PERIOD, scratch_path(spark, "cons"))


def backfill_daily_consolidations_year(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Upsert per-tag summaries of every channel and local day of 2025 in one run."""
    daily, tags = _inputs(spark, tables_dir, "meter_days", "series_tags")
    return jobs.backfill_local_days(daily, tags, defaults.YEAR, scratch_path(spark, "cons"))


def series_tag_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """When each series gained and lost each tag, over all dated tag exports."""
    (exported,) = _inputs(spark, tables_dir, "tag_exports")
    return tag_history.series_tag_history(exported)
