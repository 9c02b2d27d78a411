"""Filters on daily summaries and tags.

Channel and range filters are plain comparisons on columns, so Catalyst
pushes them into the Parquet scan (and into partition pruning where the
table is partitioned by channel).
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.time import DAY_US, SECOND_US, Period, day_start, micros

EXCLUDED_TAG_KEYS = ("asset",)
EXCLUDED_TAG_VALUES = ("channel",)


def filter_channel(daily: DataFrame, channel: str) -> DataFrame:
    """Keep one channel; text compares exactly (gdt is not GDT)."""
    return daily.where(F.col("channel") == F.lit(channel))


def filter_period(daily: DataFrame, period: Period, column: str = "date") -> DataFrame:
    """Keep ``start < date <= end``: a stamp at start is out, one at end is in."""
    return daily.where((F.col(column) > period.start_literal()) & (F.col(column) <= period.end_literal()))


def scan_daily(daily: DataFrame, channel: str, period: Period) -> DataFrame:
    """One channel's summaries whose period ends inside ``(start, end]``."""
    return filter_period(filter_channel(daily, channel), period)


def _grid_offset(period: Period, column: str = "date"):
    return F.pmod(micros(F.col(column)) - F.lit(period.start_us), F.lit(DAY_US))


def filter_day_ends(daily: DataFrame, period: Period) -> DataFrame:
    """Keep summaries stamped exactly on a day end: start plus whole 24-hour days.

    Adds ``period_start``, 24 hours before the stamp.
    """
    return daily.where(_grid_offset(period) == 0).withColumn("period_start", day_start(F.col("date")))


def filter_off_grid(daily: DataFrame, period: Period) -> DataFrame:
    """Keep summaries stamped between day ends, with the seconds past the latest one."""
    offset = _grid_offset(period)
    return (daily.where(offset != 0)
            .withColumn("offset_seconds", ((offset - F.pmod(offset, F.lit(SECOND_US))) / F.lit(SECOND_US)).cast("long")))


def filter_tags(tags: DataFrame, keys: Iterable[str] = EXCLUDED_TAG_KEYS,
                values: Iterable[str] = EXCLUDED_TAG_VALUES) -> DataFrame:
    """Drop tag rows with an excluded key or an excluded value; repeats stay."""
    keys, values = list(keys), list(values)
    keep = F.lit(True)
    if keys:
        keep = keep & ~F.col("tag_key").isin(keys)
    if values:
        keep = keep & ~F.col("tag_value").isin(values)
    return tags.where(keep)


def filter_tag_key(rows: DataFrame, key: str) -> DataFrame:
    """Keep rows of exactly one tag key (ZipCode is not zipCode)."""
    return rows.where(F.col("tag_key") == F.lit(key))
