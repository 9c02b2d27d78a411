"""A running quality summary per upload file of the measurement feed.

A file replayed into the landing folder is not counted again, while a file
ingested twice carries new line ids and is; a ledger of deliveries, which
grows with files and not with lines, tells them apart.  Each micro-batch writes, in a
folder named by its batch id, one partial row per file (line and malformed
counts, date span, arrival) and the distinct parsed sources per file.  The
summary merges the partials: counts add, spans widen, sources are counted
distinct across batches, so lines of one file spread over micro-batches
update its single row.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .. import schemas
from ..session import checkpointed
from ..sources import feed, fs
from . import common

PARTIAL_SCHEMA = ("batch_id LONG, file_name STRING, received_at TIMESTAMP, lines LONG, malformed LONG, "
                  "first_date TIMESTAMP, last_date TIMESTAMP")
SOURCES_SCHEMA = "batch_id LONG, file_name STRING, source STRING"


def file_quality_batch(out: str):
    out = out.rstrip("/")

    def fold(batch: DataFrame, batch_id: int) -> None:
        outcome = checkpointed(feed.parse_outcomes(common.new_deliveries(batch, f"{out}/deliveries", batch_id)))
        ok = F.col("reason").isNull()
        partial = outcome.groupBy("file_name").agg(
            F.max("received_at").alias("received_at"),
            F.count(F.lit(1)).cast("long").alias("lines"),
            F.count(F.when(~ok, 1)).cast("long").alias("malformed"),
            F.min(F.when(ok, F.col("date"))).alias("first_date"),
            F.max(F.when(ok, F.col("date"))).alias("last_date"))
        partial.write.mode("overwrite").parquet(common.batch_folder(f"{out}/partials", batch_id))
        (outcome.where(ok).select("file_name", "source").distinct()
         .write.mode("overwrite").parquet(common.batch_folder(f"{out}/sources", batch_id)))

    return fold


def stream_file_quality(spark: SparkSession, landing: str, out: str,
                        max_files_per_trigger: int | None = None) -> DataFrame:
    """Consume every feed file available in ``landing``; return the per-file summary."""
    out = out.rstrip("/")
    stream = common.read_landing(spark, landing, schemas.FEED_LINES, max_files_per_trigger)
    common.run_available(common.with_landing_file(stream), file_quality_batch(out), f"{out}/checkpoint")
    return file_quality_summary(spark, out)


def file_quality_summary(spark: SparkSession, out: str) -> DataFrame:
    """Merge the per-batch partials into one row per file."""
    out = out.rstrip("/")
    if not fs.exists(spark, f"{out}/partials"):
        return spark.createDataFrame([], "file_name STRING, received_at TIMESTAMP, lines LONG, malformed LONG, "
                                         "sources LONG, first_date TIMESTAMP, last_date TIMESTAMP")
    partials = spark.read.schema(PARTIAL_SCHEMA).option("basePath", f"{out}/partials").parquet(f"{out}/partials")
    merged = partials.groupBy("file_name").agg(
        F.max("received_at").alias("received_at"),
        F.sum("lines").cast("long").alias("lines"),
        F.sum("malformed").cast("long").alias("malformed"),
        F.min("first_date").alias("first_date"),
        F.max("last_date").alias("last_date"))
    sources = (spark.read.schema(SOURCES_SCHEMA).option("basePath", f"{out}/sources").parquet(f"{out}/sources")
               .groupBy("file_name").agg(F.countDistinct("source").cast("long").alias("sources")))
    joined = merged.join(sources, "file_name", "left")
    return joined.select("file_name", "received_at", "lines", "malformed",
                         F.coalesce("sources", F.lit(0)).cast("long").alias("sources"),
                         "first_date", "last_date")
