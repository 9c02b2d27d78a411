"""Estimates for days without a measurement, so that every day of a series counts in bills and totals."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions.time import Period
from ..schemas import SERIES
from . import calendar, filters


def _finite(value: Column) -> Column:
    return ~F.isnan(value) & (F.abs(value) < float("inf"))


def complete_daily_sums(daily: DataFrame, channel: str, period: Period) -> DataFrame:
    """Each series' sum on every day end from its first to its last measured day.

    A day is measured by a summary with samples, stamped on its end.  On other
    days the sum lies, by time, on the line between the nearest measured days
    before and after, and ``estimated`` is true; it is null when either of
    them is not finite.

    Each measured day fills the gap to the next one, so a series grows by its
    missing days alone, and gaps are numbered in the calendar of day ends
    instead of being compared with it.
    """
    # One row per day of the range: small however large the store is.
    days = F.broadcast(calendar.day_calendar(daily.sparkSession, period).select(
        "period_end", F.row_number().over(Window.orderBy("period_end")).alias("day")))
    facts = filters.scan_daily(daily, channel, period).where("sample_count > 0").withColumnRenamed("date", "period_end")
    measured = facts.join(days, "period_end").select(*SERIES, "day", "sum_value")
    in_time = Window.partitionBy(*SERIES).orderBy("day")
    ahead = measured.withColumns({"next_day": F.lead("day").over(in_time), "next_sum": F.lead("sum_value").over(in_time)})
    until = F.greatest(F.coalesce("next_day", "day"), F.col("day") + 1) - 1
    filled = ahead.withColumn("at", F.explode(F.sequence("day", until)))
    share = (F.col("at") - F.col("day")) / (F.col("next_day") - F.col("day"))
    between = F.col("sum_value") * (1 - share) + F.col("next_sum") * share
    estimated = F.col("at") > F.col("day")
    value = (F.when(~estimated, F.col("sum_value"))
             .when(_finite(F.col("sum_value")) & _finite(F.col("next_sum")), between))
    return (filled.select(*SERIES, F.col("at").alias("day"), value.alias("sum_value"), estimated.alias("estimated"))
            .join(days, "day").select(*SERIES, "period_end", "sum_value", "estimated"))
