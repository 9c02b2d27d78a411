"""When each series had a tag, from successive full tag exports."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from .. import schemas


def series_tag_history(tag_exports: DataFrame) -> DataFrame:
    """One row per tag and unbroken run of exports that hold it, valid in ``[valid_from, valid_to)``.

    ``valid_to`` is the first export without the tag, null while the latest export has it. A tag that
    vanishes and returns has several rows; rows repeated within an export count once.
    """
    tag = schemas.columns(schemas.TAGS)
    in_time = Window.orderBy("exported_at")  # one row per export, not per tag
    exports = tag_exports.select("exported_at").distinct().select(
        "exported_at", F.row_number().over(in_time).alias("_n"), F.lead("exported_at").over(in_time).alias("_next"))
    held = tag_exports.select("exported_at", *tag).distinct().join(exports, "exported_at")
    run = F.col("_n") - F.row_number().over(Window.partitionBy(*tag).orderBy("_n"))
    return held.withColumn("_run", run).groupBy(*tag, "_run").agg(
        F.min("exported_at").alias("valid_from"), F.max_by("_next", "_n").alias("valid_to")).drop("_run")


def latest_exports(tag_exports: DataFrame, instants: DataFrame, at: str) -> DataFrame:
    """``(at, exported_at)``: the latest export taken no later than each instant of the column ``at``.

    Instants before the first export have none and are left out. Exports and instants are lined up in
    time, one row each, so nothing is compared pair by pair.
    """
    taken = tag_exports.select("exported_at").distinct().select(F.col("exported_at").alias(at), "exported_at")
    line = taken.unionByName(instants.select(at, F.lit(None).cast("timestamp").alias("exported_at")))
    latest = line.withColumn("_latest", F.max("exported_at").over(Window.orderBy(at)))  # equal times count
    return latest.where(F.col("exported_at").isNull() & F.col("_latest").isNotNull()).select(
        at, F.col("_latest").alias("exported_at"))
