"""Data-quality profiles of the feed, the daily store and the tags.

Each profile is a grouped aggregate or an anti-join, so it runs in the same
one or two shuffles at any size, with partial aggregation before each.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions import time
from ..functions.time import DAY_US, HOUR_US, Period
from ..schemas import DAILY_KEY, SERIES
from ..session import checkpointed
from . import filters
from .joins import weighted_tags
from .rollups import clean_tags

TAG_COLUMNS = ["source", "channel", "tag_key", "tag_value"]


# ---------------------------------------------------------------- daily store

def validate_daily_store(daily: DataFrame) -> DataFrame:
    """One row per stored summary and law it breaks."""
    s, lo, hi, n = (F.col(c) for c in ("sum_value", "min_value", "max_value", "sample_count"))
    finite = s.isNotNull() & lo.isNotNull() & hi.isNotNull() & ~F.isnan(s) & ~F.isnan(lo) & ~F.isnan(hi)

    def outside(bound, below: bool):
        product = bound * n.cast("double")
        slack = F.abs(product) * F.lit(1e-9) + F.lit(1e-9)
        return (s < product - slack) if below else (s > product + slack)

    rules = [
        ("nan_value", F.isnan(s) | F.isnan(lo) | F.isnan(hi)),
        ("count_negative", n < 0),
        ("empty_with_values", (n == 0) & (lo.isNotNull() | hi.isNotNull() | (s != 0))),
        ("values_missing", (n > 0) & (lo.isNull() | hi.isNull())),
        ("min_above_max", lo.isNotNull() & hi.isNotNull() & ~F.isnan(lo) & ~F.isnan(hi) & (lo > hi)),
        ("sum_outside_bounds", finite & (n > 0) & (outside(lo, True) | outside(hi, False))),
    ]
    # One candidate per rule, null when the rule holds; exploding and dropping
    # the nulls stays in generated code, unlike a higher-order filter.
    candidates = F.array(*[F.when(F.coalesce(cond, F.lit(False)), F.lit(name)) for name, cond in rules])
    return daily.select(*DAILY_KEY, F.explode(candidates).alias("rule")).where(F.col("rule").isNotNull())


def series_coverage(daily: DataFrame) -> DataFrame:
    """Per series: rows, span, empty rows, NaN rows and the merged count."""
    nan_row = F.isnan("sum_value") | F.isnan("min_value") | F.isnan("max_value")
    return daily.groupBy(*SERIES).agg(
        F.count(F.lit(1)).cast("long").alias("rows"),
        F.min("date").alias("first_date"),
        F.max("date").alias("last_date"),
        F.count(F.when(F.col("sample_count") == 0, 1)).cast("long").alias("empty_rows"),
        F.count(F.when(F.coalesce(nan_row, F.lit(False)), 1)).cast("long").alias("nan_rows"),
        F.sum("sample_count").cast("long").alias("total"),
    )


def stamp_alignment_profile(daily: DataFrame) -> DataFrame:
    """Count each series' stamps by local midnight, UTC midnight, local noon or other."""
    wall = F.pmod(time.cet_wall_us(F.col("date")), F.lit(DAY_US))
    utc = F.pmod(time.micros(F.col("date")), F.lit(DAY_US))
    stamp_class = (F.when(wall == 0, "local_midnight").when(utc == 0, "utc_midnight")
                   .when(wall == 12 * HOUR_US, "local_noon").otherwise("other"))
    return daily.groupBy(*SERIES, stamp_class.alias("stamp_class")).agg(F.count(F.lit(1)).cast("long").alias("rows"))


def missing_days(daily: DataFrame, channel: str, period: Period) -> DataFrame:
    """Calendar days inside each series' span of day-end facts that have no fact.

    Each series' day ends are ordered once; only the gaps between
    neighbouring facts are expanded into rows.
    """
    facts = filters.filter_day_ends(filters.scan_daily(daily, channel, period), period)
    stamps = facts.select(*SERIES, time.micros(F.col("date")).alias("us")).distinct()
    following = F.lead("us").over(Window.partitionBy(*SERIES).orderBy("us"))
    gaps = stamps.withColumn("next_us", following).where(F.col("next_us") - F.col("us") > F.lit(DAY_US))
    days = F.sequence(F.col("us") + F.lit(DAY_US), F.col("next_us") - F.lit(DAY_US), F.lit(DAY_US))
    return gaps.select(*SERIES, F.explode(days).alias("us")).select(
        *SERIES, time.from_micros(F.col("us")).alias("period_end"))


#: Why a day is missing from the store: the feed can fill it, has only damaged lines for it, or never brought it.
NOT_LOADED, MALFORMED, NOT_SENT = "not_loaded", "malformed", "not_sent"


def explain_missing_days(missing: DataFrame, outcomes: DataFrame) -> DataFrame:
    """The missing days with a ``cause``, the number of feed ``lines`` for the day and when the last one arrived.

    ``outcomes`` are feed lines as :func:`feed.line_subjects` gives them: even a
    malformed line belongs to a day if its series and time can be read.
    Lines of days that aren't missing drop out at the join, before anything
    is counted.
    """
    key = [*SERIES, "period_end"]
    found = outcomes.join(missing, key).groupBy(*key).agg(
        F.count("*").alias("lines"), F.max("received_at").alias("last_received"), F.bool_or(F.col("reason").isNull()).alias("_good"))
    cause = F.when(F.col("_good"), NOT_LOADED).when(F.col("lines") > 0, MALFORMED).otherwise(NOT_SENT)
    return missing.join(found, key, "left").select(
        *key, cause.alias("cause"), F.coalesce("lines", F.lit(0)).cast("long").alias("lines"), "last_received")


def untagged_series(daily: DataFrame, tags: DataFrame) -> DataFrame:
    """Stored series that no tag row describes, with their row counts."""
    counts = daily.groupBy(*SERIES).agg(F.count(F.lit(1)).cast("long").alias("rows"))
    return counts.join(tags.select(*SERIES), SERIES, "left_anti")


def orphan_tags(daily: DataFrame, tags: DataFrame) -> DataFrame:
    """Tagged series without stored summaries, with their tag row counts."""
    counts = tags.groupBy(*SERIES).agg(F.count(F.lit(1)).cast("long").alias("tag_rows"))
    return counts.join(daily.select(*SERIES).distinct(), SERIES, "left_anti")


# ---------------------------------------------------------------- tags

def repeated_tags(tags: DataFrame) -> DataFrame:
    """Distinct tag rows occurring more than once, with their number of copies."""
    return (tags.groupBy(*TAG_COLUMNS).agg(F.count(F.lit(1)).cast("long").alias("copies"))
            .where(F.col("copies") >= 2))


def tag_changes(staged: DataFrame, feed: DataFrame) -> DataFrame:
    """Tags present on one side only: 'staged_only' or 'feed_only'.

    Both sides are tagged and grouped once on the four columns, a single
    shuffle with partial aggregation, instead of two anti-joins.
    """
    sides = (staged.select(*TAG_COLUMNS, F.lit(1).alias("in_staged"), F.lit(0).alias("in_feed"))
             .unionByName(feed.select(*TAG_COLUMNS, F.lit(0).alias("in_staged"), F.lit(1).alias("in_feed"))))
    presence = sides.groupBy(*TAG_COLUMNS).agg(F.max("in_staged").alias("s"), F.max("in_feed").alias("f"))
    return (presence.where(F.col("s") != F.col("f"))
            .select(*TAG_COLUMNS, F.when(F.col("s") == 1, "staged_only").otherwise("feed_only").alias("side")))


def tag_key_catalog(tags: DataFrame) -> DataFrame:
    """Per tag key: distinct values, distinct series, rows and the longest value."""
    return tags.groupBy("tag_key").agg(
        F.countDistinct("tag_value").cast("long").alias("values"),
        F.countDistinct("source", "channel").cast("long").alias("series"),
        F.count(F.lit(1)).cast("long").alias("rows"),
        F.max(F.length("tag_value")).cast("int").alias("max_value_length"),
    )


def series_per_tag_value(daily: DataFrame, tags: DataFrame, channel: str, period: Period) -> DataFrame:
    """Series behind each tag value of a range, and the tag rows that multiply them."""
    active = filters.scan_daily(daily, channel, period).select(*SERIES).distinct()
    matched = weighted_tags(clean_tags(tags)).join(active, SERIES, "left_semi")
    return matched.groupBy("tag_key", "tag_value", "channel").agg(
        F.countDistinct("source").cast("long").alias("series"),
        F.sum("copies").cast("long").alias("tag_rows"))


# ---------------------------------------------------------------- feed

def feed_lines_per_source(parsed: DataFrame) -> DataFrame:
    """Well-formed lines per source and their share of all well-formed lines."""
    counts = checkpointed(parsed.groupBy("source").agg(F.count(F.lit(1)).cast("long").alias("lines")))
    return counts.withColumn("share", F.col("lines") / counts.select(F.sum("lines").cast("double")).scalar())


def quarantine_reasons_per_file(quarantined: DataFrame) -> DataFrame:
    """Malformed feed lines per upload file and reason, with the span of line numbers."""
    return quarantined.groupBy("file_name", "reason").agg(
        F.count(F.lit(1)).cast("long").alias("lines"),
        F.min("line_no").alias("first_line_no"),
        F.max("line_no").alias("last_line_no"))


def feed_file_summary(classified: DataFrame) -> DataFrame:
    """Per upload file: arrival, lines, malformed lines, sources and date span.

    ``classified`` is the feed with its parse outcome: the parsed
    ``source`` and ``date`` (null on malformed lines) and ``reason``.
    """
    ok = F.col("reason").isNull()
    return classified.groupBy("file_name").agg(
        F.max("received_at").alias("received_at"),
        F.count(F.lit(1)).cast("long").alias("lines"),
        F.count(F.when(~ok, 1)).cast("long").alias("malformed"),
        F.countDistinct(F.when(ok, F.col("source"))).cast("long").alias("sources"),
        F.min(F.when(ok, F.col("date"))).alias("first_date"),
        F.max(F.when(ok, F.col("date"))).alias("last_date"),
    )
