"""Consolidation: merging summaries per series, per tag value, per day and per period.

Every rollup is one declarative plan: filter, join to the tags of each
series, group.  Range rollups merge each series first (eager aggregation),
so the tag join emits one row per tag row.  Rollups that keep many
summaries per series (one per day) join distinct tag rows with their number
of copies instead, which scales sums and counts, so repeated tag rows never
repeat those summaries.  All four merges are decomposable, so Spark aggregates
partially before each shuffle and a popular tag value never lands in one
task with all its rows.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions import time
from ..functions.summary import merge_columns
from ..functions.time import DAY_US, HOUR_US, Period
from ..schemas import CONSOLIDATION_KEY, SERIES, TAG
from . import calendar, filters, joins, tag_history

CONSOLIDATION_COLUMNS = ["tag_key", "tag_value", "channel", "period_start", "period_end",
                         "sum_value", "min_value", "max_value", "sample_count"]


def merge_summaries(summaries: DataFrame, keys: Iterable[str]) -> DataFrame:
    """One merged summary per distinct key: sum, least min, greatest max, sum of counts."""
    return summaries.groupBy(*keys).agg(*merge_columns())


def rollup_series_period(daily: DataFrame, channel: str, period: Period) -> DataFrame:
    """One channel's summaries in a range collapsed to one summary per series."""
    return merge_summaries(filters.scan_daily(daily, channel, period), SERIES)


def clean_tags(tags: DataFrame, excluded_keys: Iterable[str] = filters.EXCLUDED_TAG_KEYS,
               excluded_values: Iterable[str] = filters.EXCLUDED_TAG_VALUES) -> DataFrame:
    return filters.filter_tags(tags, excluded_keys, excluded_values).select(*SERIES, "tag_key", "tag_value")


def tagged_facts(daily: DataFrame, tags: DataFrame, channel: str, period: Period,
                 excluded_keys: Iterable[str] = filters.EXCLUDED_TAG_KEYS,
                 excluded_values: Iterable[str] = filters.EXCLUDED_TAG_VALUES) -> DataFrame:
    """Each summary of the range paired with every kept tag row of its series."""
    facts = filters.scan_daily(daily, channel, period)
    joined = joins.join_tags(facts, clean_tags(tags, excluded_keys, excluded_values))
    return joined.select("source", "channel", "date", "tag_key", "tag_value",
                         "sum_value", "min_value", "max_value", "sample_count")


def _daily_rollup(facts: DataFrame, tags: DataFrame, series: list[str] = SERIES) -> DataFrame:
    joined = joins.join_weighted_tags(facts, tags, series)
    merged = joined.groupBy("tag_key", "tag_value", "channel", F.col("date").alias("period_end")).agg(
        *merge_columns("copies"))
    return merged.withColumn("period_start", time.day_start(F.col("period_end"))).select(*CONSOLIDATION_COLUMNS)


def rollup_tags_daily(daily: DataFrame, tags: DataFrame, channel: str | None, period: Period,
                      excluded_keys: Iterable[str] = filters.EXCLUDED_TAG_KEYS,
                      excluded_values: Iterable[str] = filters.EXCLUDED_TAG_VALUES) -> DataFrame:
    """One summary per tag value, channel and 24-hour day of the range.

    Only summaries stamped exactly on a day end count; every day is one
    grouping key, so the whole range is one pass with one aggregation.  With
    ``channel=None`` every channel is consolidated at once, each on its own.
    """
    facts = filters.filter_period(daily if channel is None else filters.filter_channel(daily, channel), period)
    facts = facts.where(F.pmod(time.micros(F.col("date")) - F.lit(period.start_us), F.lit(time.DAY_US)) == 0)
    return _daily_rollup(facts, clean_tags(tags, excluded_keys, excluded_values))


def rollup_tags_period(daily: DataFrame, tags: DataFrame, channel: str, period: Period,
                       excluded_keys: Iterable[str] = filters.EXCLUDED_TAG_KEYS,
                       excluded_values: Iterable[str] = filters.EXCLUDED_TAG_VALUES) -> DataFrame:
    """One summary per tag value and channel over the whole range, every stamp included."""
    per_series = rollup_series_period(daily, channel, period)
    joined = joins.join_tags(per_series, clean_tags(tags, excluded_keys, excluded_values))
    merged = joined.groupBy("tag_key", "tag_value", "channel").agg(*merge_columns())
    return (merged.withColumn("period_start", period.start_literal())
            .withColumn("period_end", period.end_literal())
            .select(*CONSOLIDATION_COLUMNS))


def rollup_valid_tags_daily(daily: DataFrame, tag_exports: DataFrame, channel: str, period: Period,
                            excluded_keys: Iterable[str] = filters.EXCLUDED_TAG_KEYS,
                            excluded_values: Iterable[str] = filters.EXCLUDED_TAG_VALUES) -> DataFrame:
    """The daily rollup with the tags of the latest export taken no later than each day's end.

    An export lists all tags known when it was taken, so a series that it
    lacks has none, whatever earlier exports say.  The export of each day is
    found once per day; summaries then meet their tags by equality.
    """
    days = calendar.day_calendar(daily.sparkSession, period).select("period_end")
    valid = tag_history.latest_exports(tag_exports, days, "period_end").withColumnRenamed("period_end", "date")
    facts = filters.filter_day_ends(filters.scan_daily(daily, channel, period), period).drop("period_start")
    tags = filters.filter_tags(tag_exports, excluded_keys, excluded_values)
    # One row per day of the range: small however large the store is.
    dated = facts.join(F.broadcast(valid), "date")
    used = tags.join(F.broadcast(valid.select("exported_at").distinct()), "exported_at", "left_semi")
    return _daily_rollup(dated, used, [*SERIES, "exported_at"])


#: Rows of up to this length are days, an autumn day with 25 hours included.
LONGEST_DAY_US = 25 * HOUR_US


def facts_in_periods(daily: DataFrame, periods: DataFrame) -> DataFrame:
    """Each summary with every period of its channel that counts it, as ``period_start`` and ``period_end``.

    ``periods`` holds ``channel, period_start, period_end``.  A day counts the
    summaries stamped on its end, a longer period every stamp in ``(start, end]``.
    Periods are dealt out over the UTC days they cover, so summaries find
    them by equality.
    """
    start, end = time.micros(F.col("period_start")), time.micros(F.col("period_end"))
    is_day = end - start <= F.lit(LONGEST_DAY_US)
    last = time.floor_div(end, DAY_US)
    first = F.when(is_day, last).otherwise(time.floor_div(start, DAY_US))
    slots = periods.select("channel", "period_start", "period_end").distinct().select(
        "*", is_day.alias("_is_day"), F.explode(F.sequence(first, last)).alias("_day"))
    dated = daily.withColumn("_day", time.floor_div(time.micros(F.col("date")), DAY_US))
    counted = F.when(F.col("_is_day"), F.col("date") == F.col("period_end")).otherwise(
        (F.col("date") > F.col("period_start")) & (F.col("date") <= F.col("period_end")))
    # One row per channel, period and day: bounded by the calendar, not by the store.
    return dated.join(F.broadcast(slots), ["channel", "_day"]).where(counted).drop("_day", "_is_day")


def recompute(daily: DataFrame, tags: DataFrame, wanted: DataFrame,
              excluded_keys: Iterable[str] = filters.EXCLUDED_TAG_KEYS,
              excluded_values: Iterable[str] = filters.EXCLUDED_TAG_VALUES) -> DataFrame:
    """The consolidation rows with the keys in ``wanted``, days and longer periods, and no others.

    Keys to which no summary contributes give no row.  A tag carries the set
    of its wanted periods, so what doesn't belong to a wanted row is dropped
    right at the tag join, before anything is summed.
    """
    asked = F.struct("period_start", "period_end")
    by_tag = wanted.groupBy(*TAG, "channel").agg(F.collect_set(asked).alias("_wanted"))
    per_series = facts_in_periods(daily, wanted).groupBy(*SERIES, "period_start", "period_end").agg(*merge_columns())
    kept = joins.weighted_tags(clean_tags(tags, excluded_keys, excluded_values)).join(by_tag, [*TAG, "channel"])
    joined = per_series.join(kept, SERIES).where(F.array_contains("_wanted", asked))
    return joined.groupBy(*CONSOLIDATION_KEY).agg(*merge_columns("copies")).select(*CONSOLIDATION_COLUMNS)


def reconcile_days_to_range(daily: DataFrame, tags: DataFrame, channel: str, period: Period,
                            excluded_keys: Iterable[str] = filters.EXCLUDED_TAG_KEYS,
                            excluded_values: Iterable[str] = filters.EXCLUDED_TAG_VALUES) -> DataFrame:
    """Per tag value: the range total, the total of its days, and the count no day holds.

    Every stamp adds to the range, and stamps on a day end also add to the
    days, exactly as the range and daily rollups count them. Each series is
    summed before the tag join, so a tag row emits one joined row.
    """
    facts = filters.scan_daily(daily, channel, period)
    on_grid = F.pmod(time.micros(F.col("date")) - F.lit(period.start_us), F.lit(time.DAY_US)) == 0
    per_series = facts.groupBy(*SERIES).agg(
        F.sum("sum_value").alias("month_sum"), F.sum(F.when(on_grid, F.col("sum_value"))).alias("days_sum"),
        F.sum("sample_count").alias("month_count"), F.sum(F.when(on_grid, F.col("sample_count"))).alias("days_count"))
    joined = joins.join_weighted_tags(per_series, clean_tags(tags, excluded_keys, excluded_values))
    totals = joined.groupBy("tag_key", "tag_value", "channel").agg(
        F.sum(F.col("month_sum") * F.col("copies")).alias("month_sum"),
        F.coalesce(F.sum(F.col("days_sum") * F.col("copies")), F.lit(0.0)).alias("days_sum"),
        F.sum(F.col("month_count") * F.col("copies")).cast("long").alias("month_count"),
        F.coalesce(F.sum(F.col("days_count") * F.col("copies")), F.lit(0)).cast("long").alias("days_count"))
    return totals.select("tag_key", "tag_value", "channel", "month_sum", "days_sum", "month_count", "days_count",
                         (F.col("month_count") - F.col("days_count")).alias("gap_count"))


def reconcile_tag_keys(daily: DataFrame, tags: DataFrame, channel: str, period: Period,
                       excluded_keys: Iterable[str] = filters.EXCLUDED_TAG_KEYS,
                       excluded_values: Iterable[str] = filters.EXCLUDED_TAG_VALUES) -> DataFrame:
    """Per tag key: the channel's total, the part its tags cover, and what the rollup counts for it.

    A series that holds a key twice counts once in the covered total and
    twice in the rollup's.  Each series is summed first and meets each of
    its keys once, with the number of its tag rows.
    """
    per_series = rollup_series_period(daily, channel, period)
    kept = clean_tags(tags, excluded_keys, excluded_values)
    keys = kept.groupBy(*SERIES, "tag_key").agg(F.count("*").alias("copies"))
    whole = per_series.groupBy("channel").agg(
        F.sum("sum_value").alias("channel_sum"), F.sum("sample_count").alias("channel_count"), F.count("*").alias("_series"))
    by_key = per_series.join(keys, SERIES).groupBy("tag_key", "channel").agg(
        F.sum("sum_value").alias("covered_sum"), F.sum(F.col("sum_value") * F.col("copies")).alias("tags_sum"),
        F.sum("sample_count").alias("covered_count"), F.sum(F.col("sample_count") * F.col("copies")).alias("tags_count"),
        F.count("*").alias("_covered"))
    return by_key.join(whole, "channel").select(
        "tag_key", "channel", "channel_sum", "covered_sum", "tags_sum", "channel_count", "covered_count", "tags_count",
        (F.col("_series") - F.col("_covered")).alias("uncovered_series"))


def rollup_tag_pairs(daily: DataFrame, tags: DataFrame, channel: str, period: Period,
                     first_key: str = "zipCode", second_key: str = "segment",
                     first_name: str = "zip_code", second_name: str = "segment") -> DataFrame:
    """One summary per combination of two tag keys' values over the range."""
    per_series = rollup_series_period(daily, channel, period)
    pairs = joins.tag_pairs(tags, first_key, second_key, first_name, second_name)
    joined = per_series.join(pairs, SERIES, "inner")
    return joined.groupBy(first_name, second_name, "channel").agg(*merge_columns("copies"))


def top_values(consolidated: DataFrame, k: int) -> DataFrame:
    """The ``k`` tag values with the largest sums, ranked 1 to ``k``.

    Ties break on the tag value by code point.  Spark ranks NaN above every
    number, so a NaN sum comes first.  The limit is a top-k per partition
    merged once, so no task sees more than ``k`` rows per partition.
    """
    ranking = [F.col("sum_value").desc_nulls_last(), F.col("tag_value").asc()]
    top = consolidated.select("tag_value", "sum_value", "sample_count").orderBy(*ranking).limit(k)
    # At most k rows remain, so numbering them in one window costs nothing.
    numbered = F.row_number().over(Window.orderBy(*ranking)).cast("int").alias("rank")
    return top.select(numbered, "tag_value", "sum_value", "sample_count")


# ------------------------------------------------------------ local calendar periods

def with_local_month(daily: DataFrame, year: int) -> DataFrame:
    """Attach the Central European calendar month each summary falls in.

    A month runs from the local midnight opening its first day to the one
    after its last day, open at the start and closed at the end, so the
    month is decided by the local date just before the stamp.  Summaries
    outside ``year`` are dropped.  ``month_first`` is the month's first day;
    :func:`with_month_bounds` turns it into the month's instants.
    """
    month_first = F.trunc(time.cet_period_date(F.col("date")), "month")
    return daily.where(time.in_cet_year(F.col("date"), year)).withColumn("month_first", month_first)


def with_month_bounds(rows: DataFrame) -> DataFrame:
    """Add ``month`` ('yyyy-MM') and the local-midnight bounds from ``month_first``.

    Applied after aggregating, so the calendar arithmetic runs once per
    group rather than once per summary.
    """
    first = F.col("month_first")
    return (rows.withColumn("month", F.date_format(first, "yyyy-MM"))
            .withColumn("period_start", time.from_micros(time.cet_midnight_us(first)))
            .withColumn("period_end", time.from_micros(time.cet_midnight_us(F.add_months(first, 1))))
            .drop("month_first"))


def series_monthly_summaries(daily: DataFrame, year: int) -> DataFrame:
    """Every series per local calendar month of a year, every stamp counted."""
    merged = with_local_month(daily, year).groupBy(*SERIES, "month_first").agg(*merge_columns())
    return with_month_bounds(merged).select(*SERIES, "month", "period_start", "period_end",
                                            "sum_value", "min_value", "max_value", "sample_count")


def rollup_tags_monthly(daily: DataFrame, tags: DataFrame, year: int,
                        excluded_keys: Iterable[str] = filters.EXCLUDED_TAG_KEYS,
                        excluded_values: Iterable[str] = filters.EXCLUDED_TAG_VALUES) -> DataFrame:
    """Every channel per tag value for each local calendar month of a year.

    Each series is merged per month first, then joined to its tags.
    """
    per_series = with_local_month(daily, year).groupBy(*SERIES, "month_first").agg(*merge_columns())
    joined = joins.join_tags(per_series, clean_tags(tags, excluded_keys, excluded_values))
    merged = joined.groupBy("month_first", "tag_key", "tag_value", "channel").agg(*merge_columns())
    return with_month_bounds(merged).select("month", *CONSOLIDATION_COLUMNS)


def local_day_facts(daily: DataFrame, year: int) -> DataFrame:
    """Summaries stamped exactly on the local midnight closing a local day of ``year``.

    Adds the day's bounds: ``period_start`` is the midnight opening it, so a
    spring-forward day lasts 23 hours and a fall-back day 25.
    """
    day = time.cet_period_date(F.col("date"))
    closing = time.cet_midnight_us(F.date_add(day, 1))
    return (daily.where(time.in_cet_year(F.col("date"), year)).withColumn("_day", day)
            .where(time.micros(F.col("date")) == closing)
            .withColumn("period_start", time.from_micros(time.cet_midnight_us(F.col("_day"))))
            .drop("_day"))


def rollup_tags_local_days(daily: DataFrame, tags: DataFrame, year: int,
                           excluded_keys: Iterable[str] = filters.EXCLUDED_TAG_KEYS,
                           excluded_values: Iterable[str] = filters.EXCLUDED_TAG_VALUES) -> DataFrame:
    """Every channel per tag value and local day of a year, in one pass."""
    facts = local_day_facts(daily, year)
    joined = joins.join_weighted_tags(facts, clean_tags(tags, excluded_keys, excluded_values))
    merged = joined.groupBy("tag_key", "tag_value", "channel", "period_start",
                            F.col("date").alias("period_end")).agg(*merge_columns("copies"))
    return merged.select(*CONSOLIDATION_COLUMNS)
