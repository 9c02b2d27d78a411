"""Readers for the Parquet tables the jobs start from, always with explicit schemas."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from .. import schemas

TABLE_SCHEMAS: dict[str, T.StructType] = {
    "feed_lines": schemas.FEED_LINES,
    "tag_lines": schemas.TAG_LINES,
    "meter_days": schemas.DAILY,
    "series_tags": schemas.TAGS,
    "tag_exports": schemas.TAG_EXPORTS,
}


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read one of the named tables from a folder of ``<name>.parquet`` tables."""
    return spark.read.schema(TABLE_SCHEMAS[name]).parquet(table_path(tables_dir, name))


def feed_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "feed_lines")


def tag_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "tag_lines")


def meter_days(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "meter_days")


def series_tags(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "series_tags")


def tag_exports(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "tag_exports")
