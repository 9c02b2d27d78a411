"""Tuple-text exports of consolidations, one folder per period, and reading them back.

Each line is ``(tag_key,tag_value,sum,min,max,count)`` with numbers as Java
prints them; the line carries neither the channel nor the period start, so
each channel gets its own export root.  Folders under ``day/`` or ``month/``
are named by their period end in ISO-8601 at the export's fixed offset, such
as ``2025-11-02T00:00:00.000+01:00``.  One job writes all periods to a hidden
folder, and each period is then moved into place whole; a period that
already exists is never written again unless overwriting is asked for.

Some file systems, HDFS among them, allow no colon in names.  There, exports
are written with ``partition_names``: as ``period_end=<encoded label>``, the
way Spark names partitions.  The readers take both kinds.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from .. import schemas
from ..functions import numbers, text, time
from ..session import checkpointed
from . import fs

PERIOD_COLUMN = "period_end"


class PeriodExistsError(RuntimeError):
    """Raised when an export would write into a period folder that exists."""


def export_rows(cons: DataFrame, offset_minutes: int) -> DataFrame:
    """Consolidation rows with their tuple-text line and period label."""
    line = text.format_tuple_row(F.col("tag_key"), F.col("tag_value"), F.col("sum_value"),
                                 F.col("min_value"), F.col("max_value"), F.col("sample_count"))
    return cons.select(
        "period_end", "tag_key", "tag_value", "sum_value", "min_value", "max_value", "sample_count",
        line.alias("line"), time.iso_label(F.col("period_end"), offset_minutes).alias("label"))


def _period_folders(spark: SparkSession, folder: str) -> dict[str, str]:
    """Label -> folder name of the periods directly under an export folder."""
    names = fs.children(spark, folder)
    return {fs.unescape_partition_value(name.removeprefix(f"{PERIOD_COLUMN}=")): name for name in names}


def existing_periods(spark: SparkSession, folder: str) -> list[str]:
    """Labels of the period folders already under an export folder."""
    return sorted(_period_folders(spark, folder))


def write_export(cons: DataFrame, folder: str, offset_minutes: int, overwrite: bool = False,
                 skip_existing: bool = False, partition_names: bool = False) -> DataFrame:
    """Write consolidations as tuple text, one folder per period end, in one job.

    Fails when a period with rows already has a folder, unless ``overwrite``
    (replace those periods; the earlier ones are moved to the hidden folder
    ``_replaced`` of the export, for its owner to delete) or
    ``skip_existing`` (leave them and write only the missing ones).  Returns
    the rows written, one per line.
    """
    spark, folder = cons.sparkSession, folder.rstrip("/")
    rows = checkpointed(export_rows(cons, offset_minutes))
    existing = _period_folders(spark, folder)
    if existing and skip_existing:
        rows = rows.where(~F.col("label").isin(sorted(existing)))
    elif existing and not overwrite:
        clashing = rows.where(F.col("label").isin(sorted(existing))).select("label").distinct()
        if labels := sorted(r[0] for r in clashing.collect()):
            raise PeriodExistsError(f"export periods already exist under {folder}: {', '.join(labels)}")
    run = uuid.uuid4().hex
    staging = f"{folder}/_staging-{run}"
    (rows.select(F.col("label").alias(PERIOD_COLUMN), F.col("line").alias("value"))
     .hint("rebalance", PERIOD_COLUMN).write.partitionBy(PERIOD_COLUMN).text(staging))
    for label in fs.partition_values(spark, staging, PERIOD_COLUMN):
        encoded = f"{PERIOD_COLUMN}={fs.escape_partition_value(label)}"
        if label in existing:
            fs.rename(spark, f"{folder}/{existing[label]}", f"{folder}/_replaced/{run}/{existing[label]}")
        fs.rename(spark, f"{staging}/{encoded}", f"{folder}/{encoded if partition_names else label}")
    fs.delete_own(spark, staging)
    return rows.select(*schemas.columns(schemas.EXPORT_ROWS))


def read_export_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Every exported line with its ``period_end``, taken from the ``label`` that names its folder."""
    raw = (spark.read.option("recursiveFileLookup", "true").text(folder)
           .select("value", F.element_at(F.split("_metadata.file_path", "/"), -2).alias("_name")))
    # The path is a URI, in which Spark's own encoding of a partition name is encoded once more.
    label = F.replace(F.col("_name"), F.lit("+"), F.lit("%2B"))
    label = F.url_decode(F.replace(label, F.lit("%25"), F.lit("%")))
    label = F.regexp_replace(label, f"^{PERIOD_COLUMN}=", "")
    return raw.select(time.parse_label(label).alias("period_end"), F.col("value").alias("line"), label.alias("label"))


def _numbers(fields: Column, first: int) -> list[Column]:
    return [
        numbers.lenient_double(text.field(fields, first)).alias("sum_value"),
        numbers.lenient_double(text.field(fields, first + 1)).alias("min_value"),
        numbers.lenient_double(text.field(fields, first + 2)).alias("max_value"),
        numbers.lenient_long(text.field(fields, first + 3)).alias("sample_count"),
    ]


def read_consolidations(spark: SparkSession, folder: str) -> DataFrame:
    """Typed rows of an export folder, read the way the tuple text is read everywhere.

    Every parenthesis is removed and the line is split and trimmed.  A line
    with exactly six fields is ``ok``; one whose tag value held a comma has
    more, keeps only the value's part before the comma and gets no numbers.
    """
    lines = read_export_lines(spark, folder)
    fields = text.split_fields(text.strip_parentheses(F.col("line")))
    parsed = lines.select("period_end", fields.alias("_f"))
    ok = F.size("_f") == 6
    nums = _numbers(F.col("_f"), 3)
    return parsed.select(
        "period_end",
        text.field(F.col("_f"), 1).alias("tag_key"),
        text.field(F.col("_f"), 2).alias("tag_value"),
        *[F.when(ok, n).alias(name) for n, name in zip(nums, ["sum_value", "min_value", "max_value", "sample_count"])],
        ok.alias("ok"),
    )


def lookup_consolidations(spark: SparkSession, folder: str, tag_key: str) -> DataFrame:
    """Exported lines of exactly one tag key, typed and tied to their period."""
    lines = read_export_lines(spark, folder)
    fields = text.split_fields(text.strip_parentheses(F.col("line")))
    parsed = lines.select("period_end", fields.alias("_f"))
    return parsed.where(text.field(F.col("_f"), 1) == F.lit(tag_key)).select(
        "period_end",
        text.field(F.col("_f"), 1).alias("tag_key"),
        text.field(F.col("_f"), 2).alias("tag_value"),
        *_numbers(F.col("_f"), 3),
    )


def _exact_rows(lines: DataFrame) -> DataFrame:
    """Lines taken apart as they were rendered, with the texts of their four numbers.

    Only the outer parentheses go; the key ends at the first comma and the
    numbers follow the last four, so a tag value keeps its commas and
    parentheses.
    """
    parts = F.split(F.expr("substring(line, 2, length(line) - 2)"), ",", -1)
    n = F.size("_parts")
    return (lines.withColumn("_parts", parts)
            .withColumn("_ok", F.startswith("line", F.lit("(")) & F.endswith("line", F.lit(")")) & (n >= 6))
            .withColumn("_texts", F.slice("_parts", F.greatest(n - 3, F.lit(1)), 4))
            .select("period_end", F.get("_parts", F.lit(0)).alias("tag_key"),
                    F.array_join(F.slice("_parts", F.lit(2), F.greatest(n - 5, F.lit(0))), ",").alias("tag_value"),
                    numbers.lenient_double(F.get("_texts", F.lit(0))).alias("sum_value"),
                    numbers.lenient_double(F.get("_texts", F.lit(1))).alias("min_value"),
                    numbers.lenient_double(F.get("_texts", F.lit(2))).alias("max_value"),
                    numbers.lenient_long(F.get("_texts", F.lit(3))).alias("sample_count"), "line", "label", "_ok", "_texts"))


def read_export_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Exported lines parsed exactly, as the rows that rendered them."""
    return _exact_rows(read_export_lines(spark, folder)).select(*schemas.columns(schemas.EXPORT_ROWS))


#: Why an exported line can't be imported.
BAD_PERIOD, BAD_FORM, REPEATED_TAG = "bad_period", "bad_form", "repeated_tag"


def classify_export(spark: SparkSession, folder: str) -> DataFrame:
    """Exported lines parsed exactly, each with the ``reason`` it can't be imported, null for good ones.

    A folder without a period end in its name, a line of another form and lines of one
    period that share their tag (all of them, since none can be told to be right) are bad.
    """
    rows = _exact_rows(read_export_lines(spark, folder))
    readable = F.col("_ok")
    for place, name in enumerate(schemas.SUMMARY):
        readable = readable & (F.col(name).isNotNull() | (F.get("_texts", F.lit(place)) == "null"))
    form = F.when(F.col("period_end").isNull(), BAD_PERIOD).when(~F.coalesce(readable, F.lit(False)), BAD_FORM)
    same_tag = Window.partitionBy("label", "tag_key", "tag_value", "_form")
    return (rows.withColumn("_form", form).withColumn("_copies", F.count("*").over(same_tag))
            .withColumn("reason", F.coalesce("_form", F.when(F.col("_copies") > 1, REPEATED_TAG)))
            .drop("_ok", "_texts", "_form", "_copies"))
