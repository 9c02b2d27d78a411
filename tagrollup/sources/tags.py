"""The tag feed, the staged tuple text and reading the staged text back.

A tag line reads ``source,channel,tag_key,tag_value``; quotes mean nothing,
fields after the fourth are ignored and a line with fewer than four fields is
quarantined.  Staging renders each tag as ``(source,channel,tag_key,tag_value)``
with nothing escaped.  Reading back removes every parenthesis, so values lose
theirs, and a value holding a comma keeps only its part before the comma.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions import text


def _with_fields(tag_feed: DataFrame) -> DataFrame:
    return tag_feed.select("*", text.split_once(F.col("line")).alias("_fields"))


def _tag_columns(fields):
    return [
        text.field(fields, 1).alias("source"),
        text.field(fields, 2).alias("channel"),
        text.field(fields, 3).alias("tag_key"),
        text.field(fields, 4).alias("tag_value"),
    ]


def stage_tags(tag_feed: DataFrame, *places: str) -> DataFrame:
    """Well-formed tag lines as tag columns plus their staged tuple text.

    ``places`` are columns of the feed to keep beside ``line_id``.
    """
    split = _with_fields(tag_feed).where(F.size("_fields") >= 4)
    tags = split.select("line_id", *places, *_tag_columns(F.col("_fields")))
    return tags.withColumn(
        "staged_line",
        text.format_tuple_row(F.col("source"), F.col("channel"), F.col("tag_key"), F.col("tag_value")),
    )


def quarantine_tag_lines(tag_feed: DataFrame, *places: str) -> DataFrame:
    """Tag lines left with fewer than four fields, and how many remain."""
    split = _with_fields(tag_feed)
    return split.where(F.size("_fields") < 4).select(
        "line_id", "file_name", "line", F.size("_fields").cast("int").alias("fields"), *places)


def tags_from_staged_text(staged: DataFrame, column: str = "value") -> DataFrame:
    """Parse staged tuple-text lines back into the four tag columns."""
    fields = text.split_fields(text.strip_parentheses(F.col(column)))
    return staged.select(fields.alias("_fields")).select(*_tag_columns(F.col("_fields")))


def write_staged_tags(staged: DataFrame, path: str, mode: str = "errorifexists") -> None:
    """Write the staged tuple text, one tag per line."""
    staged.select(F.col("staged_line").alias("value")).write.mode(mode).text(path)


def read_staged_tags(spark: SparkSession, path: str) -> DataFrame:
    """Read staged tuple text back into source, channel, tag_key and tag_value."""
    return tags_from_staged_text(spark.read.text(path))
