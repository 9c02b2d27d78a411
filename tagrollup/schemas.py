"""Explicit schemas of every dataset; nothing is ever inferred."""

from __future__ import annotations

from pyspark.sql import types as T

SERIES = ["source", "channel"]
SUMMARY = ["sum_value", "min_value", "max_value", "sample_count"]
DAILY_KEY = ["source", "channel", "date"]
TAG = ["tag_key", "tag_value"]
CONSOLIDATION_KEY = ["tag_key", "tag_value", "channel", "period_start", "period_end"]

FEED_LINES = T.StructType([
    T.StructField("line_id", T.LongType()),
    T.StructField("file_name", T.StringType()),
    T.StructField("received_at", T.TimestampType()),
    T.StructField("line_no", T.IntegerType()),
    T.StructField("line", T.StringType()),
])

TAG_LINES = T.StructType([
    T.StructField("line_id", T.LongType()),
    T.StructField("file_name", T.StringType()),
    T.StructField("line", T.StringType()),
])

DAILY = T.StructType([
    T.StructField("source", T.StringType()),
    T.StructField("channel", T.StringType()),
    T.StructField("date", T.TimestampType()),
    T.StructField("sum_value", T.DoubleType()),
    T.StructField("min_value", T.DoubleType()),
    T.StructField("max_value", T.DoubleType()),
    T.StructField("sample_count", T.LongType()),
])

TAGS = T.StructType([
    T.StructField("source", T.StringType()),
    T.StructField("channel", T.StringType()),
    T.StructField("tag_key", T.StringType()),
    T.StructField("tag_value", T.StringType()),
])

CONSOLIDATION = T.StructType([
    T.StructField("tag_key", T.StringType()),
    T.StructField("tag_value", T.StringType()),
    T.StructField("channel", T.StringType()),
    T.StructField("period_start", T.TimestampType()),
    T.StructField("period_end", T.TimestampType()),
    T.StructField("sum_value", T.DoubleType()),
    T.StructField("min_value", T.DoubleType()),
    T.StructField("max_value", T.DoubleType()),
    T.StructField("sample_count", T.LongType()),
])

PARSED_FEED = T.StructType([
    T.StructField("line_id", T.LongType()),
    T.StructField("file_name", T.StringType()),
    T.StructField("received_at", T.TimestampType()),
    T.StructField("line_no", T.IntegerType()),
    *DAILY.fields,
])

FEED_QUARANTINE = T.StructType([
    T.StructField("line_id", T.LongType()),
    T.StructField("file_name", T.StringType()),
    T.StructField("line_no", T.IntegerType()),
    T.StructField("line", T.StringType()),
    T.StructField("reason", T.StringType()),
    T.StructField("received_at", T.TimestampType()),
])

STAGED_TAGS = T.StructType([
    T.StructField("line_id", T.LongType()),
    *TAGS.fields,
    T.StructField("staged_line", T.StringType()),
])

TAG_QUARANTINE = T.StructType([
    T.StructField("line_id", T.LongType()),
    T.StructField("file_name", T.StringType()),
    T.StructField("line", T.StringType()),
    T.StructField("fields", T.IntegerType()),
])

TAG_EXPORTS = T.StructType([
    T.StructField("exported_at", T.TimestampType()),
    *TAGS.fields,
])

TAG_FILE_QUARANTINE = T.StructType([
    *TAG_QUARANTINE.fields,
    T.StructField("line_no", T.IntegerType()),
])

EXPORT_ROWS = T.StructType([
    T.StructField("period_end", T.TimestampType()),
    T.StructField("tag_key", T.StringType()),
    T.StructField("tag_value", T.StringType()),
    T.StructField("sum_value", T.DoubleType()),
    T.StructField("min_value", T.DoubleType()),
    T.StructField("max_value", T.DoubleType()),
    T.StructField("sample_count", T.LongType()),
    T.StructField("line", T.StringType()),
])

EXPORT_QUARANTINE = T.StructType([
    T.StructField("folder", T.StringType()),
    T.StructField("line", T.StringType()),
    T.StructField("reason", T.StringType()),
    T.StructField("copies", T.LongType()),
])


def columns(schema: T.StructType) -> list[str]:
    return [f.name for f in schema.fields]
