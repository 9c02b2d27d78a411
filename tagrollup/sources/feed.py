"""The measurement feed: positional text lines turned into typed daily summaries.

Each line reads ``source,channel,epoch_ms,sum,max,min,count`` (the maximum
comes before the minimum).  A line is well-formed when at least seven fields
remain after splitting, field 3 is an instant of the years 1 to 9999, fields 4 to 6 are
decimal numbers (NaN and Infinity allowed) and field 7 is a 32-bit integer.
Later fields are ignored.  Every other line is quarantined with the first
check it fails, so each line is either parsed or set aside, never both.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions import numbers, text, time
from ..session import stored

TOO_FEW_FIELDS = "too_few_fields"
BAD_EPOCH = "bad_epoch"
BAD_NUMBER = "bad_number"
BAD_COUNT = "bad_count"
REASONS = [TOO_FEW_FIELDS, BAD_EPOCH, BAD_NUMBER, BAD_COUNT]


FIELD_COUNT = 7
_VALUES = ["_n", "_source", "_channel", "_epoch", "_sum", "_max", "_min", "_count"]


def _reason() -> Column:
    return (
        F.when(F.col("_n") < FIELD_COUNT, F.lit(TOO_FEW_FIELDS))
        .when(F.col("_epoch").isNull(), F.lit(BAD_EPOCH))
        .when(F.col("_sum").isNull() | F.col("_max").isNull() | F.col("_min").isNull(), F.lit(BAD_NUMBER))
        .when(F.col("_count").isNull(), F.lit(BAD_COUNT))
    )


def classify_feed(feed: DataFrame) -> DataFrame:
    """Attach the line's typed fields, their count and the quarantine reason.

    The line is split once and its fields are trimmed and strictly cast in
    one projection, where Spark shares the common work.  A one-row generator
    then fixes the results as columns, so filters on the reason (which
    Catalyst would otherwise copy down, split, casts and all, into every
    check) only test them for null.
    """
    fields = text.split_fields(F.col("line"))
    f = {i: text.field(fields, i) for i in range(1, FIELD_COUNT + 1)}
    values = [
        F.size(fields).alias("_n"),
        f[1].alias("_source"),
        f[2].alias("_channel"),
        numbers.strict_epoch_ms(f[3]).alias("_epoch"),
        numbers.strict_double(f[4]).alias("_sum"),
        numbers.strict_double(f[5]).alias("_max"),
        numbers.strict_double(f[6]).alias("_min"),
        numbers.strict_int(f[7]).alias("_count"),
    ]
    typed = feed.select("*", *values)
    fixed = typed.select(*feed.columns, F.inline(F.array(F.struct(*_VALUES))))
    return fixed.withColumn("reason", _reason())


def _typed(classified: DataFrame) -> DataFrame:
    return classified.where(F.col("reason").isNull()).select(
        "line_id", "file_name", "received_at", "line_no",
        F.col("_source").alias("source"),
        F.col("_channel").alias("channel"),
        time.epoch_ms_to_timestamp(F.col("_epoch")).alias("date"),
        F.col("_sum").alias("sum_value"),
        F.col("_min").alias("min_value"),
        F.col("_max").alias("max_value"),
        F.col("_count").cast("long").alias("sample_count"),
    )


def _quarantined(classified: DataFrame) -> DataFrame:
    return classified.where(F.col("reason").isNotNull()).select(
        "line_id", "file_name", "line_no", "line", "reason", "received_at")


def read_measurements(feed: DataFrame) -> DataFrame:
    """Typed daily summaries of every well-formed feed line, with file metadata.

    Values bind by name: the feed's fifth field is the maximum, the sixth the
    minimum.  Repeats are kept; source and channel keep their case.
    """
    return _typed(classify_feed(feed))


def quarantine_feed_lines(feed: DataFrame) -> DataFrame:
    """Every malformed feed line with the first check it fails."""
    return _quarantined(classify_feed(feed))


def line_subjects(feed: DataFrame) -> DataFrame:
    """Every feed line whose series and time can be read: which day it is about, and why it was rejected, if it was."""
    return classify_feed(feed).where(F.col("_epoch").isNotNull()).select(
        F.col("_source").alias("source"), F.col("_channel").alias("channel"),
        time.epoch_ms_to_timestamp(F.col("_epoch")).alias("period_end"), "reason", "received_at")


def parse_outcomes(feed: DataFrame) -> DataFrame:
    """Every feed line with its reason (null when well-formed) and its parsed
    source and date (null when malformed)."""
    classified = classify_feed(feed)
    ok = F.col("reason").isNull()
    return classified.select(
        "line_id", "file_name", "received_at", "line_no", "line", "reason",
        F.when(ok, F.col("_source")).alias("source"),
        F.when(ok, time.epoch_ms_to_timestamp(F.col("_epoch"))).alias("date"),
    )


def split_feed(feed: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Both halves of one classification: (parsed rows, quarantined lines).

    The feed is read and parsed once, here; both halves read the outcome from the shared scratch folder.
    """
    line = F.when(F.col("reason").isNotNull(), F.col("line")).alias("line")
    outcome = stored(classify_feed(feed).select("line_id", "file_name", "received_at", "line_no", line, "reason", *_VALUES[1:]))
    return _typed(outcome), _quarantined(outcome)
