"""Continuous staging of the tag feed, file by file.

Files replayed into the landing folder are not staged again; a ledger of
deliveries, which grows with files and not with lines, tells them.  Each micro-batch writes its
staged rows, their tuple text and its quarantined lines into folders named
by the batch id; a batch that runs again overwrites its own folders, so
every line is staged or quarantined exactly once across stops and restarts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .. import schemas
from ..session import checkpointed
from ..sources import fs, tags as tag_text
from . import common


def tag_staging_batch(out: str):
    out = out.rstrip("/")

    def fold(batch: DataFrame, batch_id: int) -> None:
        lines = checkpointed(common.new_deliveries(batch, f"{out}/deliveries", batch_id))
        staged = tag_text.stage_tags(lines)
        staged.write.mode("overwrite").parquet(common.batch_folder(f"{out}/staged_rows", batch_id))
        (staged.select(F.col("staged_line").alias("value"))
         .write.mode("overwrite").text(common.batch_folder(f"{out}/staged", batch_id)))
        (tag_text.quarantine_tag_lines(lines)
         .write.mode("overwrite").parquet(common.batch_folder(f"{out}/quarantine", batch_id)))

    return fold


def stream_tag_staging(spark: SparkSession, landing: str, out: str,
                       max_files_per_trigger: int | None = None) -> DataFrame:
    """Stage every tag file available in ``landing``; return all staged rows so far."""
    out = out.rstrip("/")
    stream = common.read_landing(spark, landing, schemas.TAG_LINES, max_files_per_trigger)
    common.run_available(common.with_landing_file(stream), tag_staging_batch(out), f"{out}/checkpoint")
    return read_staged_rows(spark, out)


def read_staged_rows(spark: SparkSession, out: str) -> DataFrame:
    path = f"{out.rstrip('/')}/staged_rows"
    if not fs.exists(spark, path):
        return spark.createDataFrame([], schemas.STAGED_TAGS)
    return (spark.read.schema(schemas.STAGED_TAGS).option("basePath", path).parquet(path)
            .select(*schemas.columns(schemas.STAGED_TAGS)))


def read_tag_quarantine(spark: SparkSession, out: str) -> DataFrame:
    path = f"{out.rstrip('/')}/quarantine"
    if not fs.exists(spark, path):
        return spark.createDataFrame([], schemas.TAG_QUARANTINE)
    return (spark.read.schema(schemas.TAG_QUARANTINE).option("basePath", path).parquet(path)
            .select(*schemas.columns(schemas.TAG_QUARANTINE)))
