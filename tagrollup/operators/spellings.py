"""Uniting the spellings of a tag value, so that case and stray blanks don't split totals."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions import text
from ..functions.summary import merge_columns
from ..functions.time import Period
from . import rollups


def usual_spellings(tags: DataFrame) -> DataFrame:
    """``(tag_key, tag_value, usual_value)``: for every spelling the one that most tag rows use.

    Spellings of one value are equal in lower case after trimming, under the
    same key.  Ties go to the least spelling by code point.
    """
    used = tags.groupBy("tag_key", "tag_value").agg(F.count("*").alias("rows"))
    used = used.withColumn("_value", F.lower(text.trim(F.col("tag_value"))))
    most = F.min_by("tag_value", F.struct(-F.col("rows"), "tag_value")).alias("usual_value")
    usual = used.groupBy("tag_key", "_value").agg(most)
    return used.join(usual, ["tag_key", "_value"]).select("tag_key", "tag_value", "usual_value")


def rollup_unified_tags_daily(daily: DataFrame, tags: DataFrame, channel: str, period: Period) -> DataFrame:
    """The daily rollup with the rows of all spellings of a value merged under the usual one.

    Spellings are united after consolidating, when one row per value and day
    is left, so no summary meets the spelling table.
    """
    rows = rollups.rollup_tags_daily(daily, tags, channel, period)
    united = rows.join(usual_spellings(rollups.clean_tags(tags)), ["tag_key", "tag_value"])
    merged = united.groupBy("tag_key", F.col("usual_value").alias("tag_value"), "channel", "period_start", "period_end")
    return merged.agg(*merge_columns()).select(*rollups.CONSOLIDATION_COLUMNS)
