"""Calendars of period ends, built from parameters with ``spark.range``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions import time
from ..functions.time import DAY_US, Period


def day_calendar(spark: SparkSession, period: Period) -> DataFrame:
    """Day ends after ``start``, 24 hours apart, until one reaches ``end``.

    A range that is not a whole number of days ends with a day that reaches
    past ``end``; an empty range gives no days.  Each row carries the day's
    ``period_start``, ``period_end`` and label at the range's offset.
    """
    ends = spark.range(period.day_count).select(
        time.from_micros(F.lit(period.start_us) + (F.col("id") + F.lit(1)) * F.lit(DAY_US)).alias("period_end"))
    return ends.select(time.day_start(F.col("period_end")).alias("period_start"), "period_end",
                       time.iso_label(F.col("period_end"), period.offset_minutes).alias("label"))
