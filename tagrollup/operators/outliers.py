"""Summaries that stand out from their own series, to check meters before billing."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions import time
from ..functions.time import DAY_US, Period
from ..schemas import SERIES
from . import filters


def _median(values: Column) -> Column:
    """The middle of an array of numbers, or the mean of the middle two."""
    ordered, n = F.sort_array(values), F.size(values)
    return (F.get(ordered, F.floor((n - 1) / 2).cast("int")) + F.get(ordered, F.floor(n / 2).cast("int"))) / 2


def flag_unusual_days(daily: DataFrame, channel: str, period: Period, history_days: int = 28,
                      least: int = 14, factor: float = 6.0) -> DataFrame:
    """``(source, channel, date, reading, usual, spread)`` of summaries far from the series' recent readings.

    A reading is the sum per sample.  ``usual`` is the median reading of the
    ``history_days`` before, and ``spread`` the median distance from it; both
    shrug off earlier outliers.  A summary is listed when at least ``least``
    others came before it and it lies more than ``factor`` spreads away.

    A history holds a few stamps a day for some weeks, so its readings are
    sorted as a small array inside the row.
    """
    span = history_days * DAY_US
    facts = filters.scan_daily(daily, channel, Period.between(period.start_us - span, period.end_us))
    finite = ~F.isnan("sum_value") & (F.abs("sum_value") < float("inf"))
    readings = facts.where((F.col("sample_count") > 0) & finite).select(
        *SERIES, "date", (F.col("sum_value") / F.col("sample_count")).alias("reading"))
    before = Window.partitionBy(*SERIES).orderBy(time.micros(F.col("date"))).rangeBetween(-span, -1)
    known = filters.filter_period(readings.withColumn("_before", F.collect_list("reading").over(before)), period)
    known = known.where(F.size("_before") >= least).withColumn("usual", _median(F.col("_before")))
    known = known.withColumn("spread", _median(F.transform("_before", lambda x: F.abs(x - F.col("usual")))))
    return known.where(F.abs(F.col("reading") - F.col("usual")) > factor * F.col("spread")).drop("_before")
