"""Per-tag daily consolidations maintained from the feed as it streams in.

Minimum and maximum cannot be retracted, so a correction is absorbed by
recomputing the rows it touches rather than by adding deltas.  Per
micro-batch the job:

1. quarantines malformed lines, each ``line_id`` once;
2. keeps each key's winning line for the channel and range where it is newer
   than the latest fact known, and finds which of them bring other values;
3. recomputes the consolidation rows behind which a day-end fact changed,
   from the latest facts and the static tags, and no others;
4. writes the difference to the previous rows as a changelog folder for the
   batch id (kept if it exists, so a replay emits it once);
5. replaces those rows in the consolidation table;
6. stores the latest facts.

The facts are stored last: a batch that was stopped finds the same changes
again, one that was finished finds none.  So a replayed batch changes
nothing, and the final table equals the batch rollup over the latest feed
facts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .. import schemas
from ..functions.summary import same_double
from ..functions.time import Period
from ..operators import filters, rollups, versions
from ..plans.jobs import feed_quarantine_table
from ..session import checkpointed
from ..sources import feed, fs, keyed
from . import common

CHANGE_COLUMNS = ["batch_id", "change", *schemas.CONSOLIDATION_KEY, *schemas.SUMMARY]


def changes_between(old: DataFrame, new: DataFrame, batch_id: int) -> DataFrame:
    """Inserted, updated and deleted consolidation rows between two versions of some days."""
    key = schemas.CONSOLIDATION_KEY
    o = old.select(*key, *[F.col(c).alias(f"old_{c}") for c in schemas.SUMMARY])
    n = new.select(*key, *[F.col(c).alias(f"new_{c}") for c in schemas.SUMMARY])
    joined = o.join(n, key, "full_outer")
    present_old = F.col("old_sample_count").isNotNull() | F.col("old_sum_value").isNotNull()
    present_new = F.col("new_sample_count").isNotNull() | F.col("new_sum_value").isNotNull()
    same = F.lit(True)
    for c in schemas.SUMMARY:
        same = same & same_double(F.col(f"old_{c}"), F.col(f"new_{c}"))
    change = (F.when(~present_old, "insert").when(~present_new, "delete")
              .when(~same, "update"))
    values = [F.when(present_new, F.col(f"new_{c}")).otherwise(F.col(f"old_{c}")).alias(c) for c in schemas.SUMMARY]
    return (joined.withColumn("change", change).where(F.col("change").isNotNull())
            .select(F.lit(batch_id).cast("long").alias("batch_id"), "change", *key, *values))


def consolidation_batch(tags: DataFrame, channel: str, period: Period, facts_path: str,
                        table_path: str, changelog_path: str, quarantine_path: str):
    """The ``foreachBatch`` function that folds one micro-batch into the consolidations."""
    facts = common.versioned_store(facts_path)
    table = keyed.consolidation_table(table_path)
    quarantine = feed_quarantine_table(quarantine_path)

    def fold(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        parsed, bad = feed.split_feed(batch)
        quarantine.append_new(bad.dropDuplicates(["line_id"]))
        in_range = filters.scan_daily(parsed, channel, period)
        winners = checkpointed(versions.latest_versions(in_range).select(*facts.columns))
        newer = checkpointed(common.newer_winners(winners, facts))
        other = F.lit(False)
        for c in schemas.SUMMARY:
            other = other | ~same_double(F.col(c), F.col(f"old_{c}"))
        changed = filters.filter_day_ends(facts.changes(newer).where(other), period).withColumnRenamed("date", "period_end")
        touched = checkpointed(changed.join(rollups.clean_tags(tags), schemas.SERIES)
                               .select(*schemas.CONSOLIDATION_KEY).distinct())
        partitions = table.touched_partitions(touched.select(*[expr().alias(name) for name, expr in table.partitions]))
        if partitions:  # facts and consolidations are both partitioned by the day of the period's end
            earlier = facts.restrict_to(facts.read_partitioned(spark), partitions)
            current = earlier.select(*facts.columns).join(newer, schemas.DAILY_KEY, "left_anti").unionByName(newer)
            new_rows = checkpointed(rollups.recompute(current, tags, touched))
            old_rows = (table.restrict_to(table.read_partitioned(spark), partitions).select(*table.columns)
                        .join(touched, schemas.CONSOLIDATION_KEY, "left_semi"))
            folder = common.batch_folder(changelog_path, batch_id)
            if not fs.exists(spark, f"{folder}/_SUCCESS"):
                (changes_between(old_rows, new_rows, batch_id).drop("batch_id")
                 .write.mode("overwrite").parquet(folder))
            table.replace(new_rows, keys=touched)
        facts.upsert(newer)

    return fold


def stream_daily_consolidations(spark: SparkSession, landing: str, tags: DataFrame, channel: str,
                                period: Period, work: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Consume the available feed files and return the consolidation table afterwards.

    ``work`` holds the checkpoint, the latest facts, the table, the
    changelog and the quarantine; rerunning with the same folder resumes.
    """
    work = work.rstrip("/")
    stream = common.read_landing(spark, landing, schemas.FEED_LINES, max_files_per_trigger)
    fold = consolidation_batch(tags, channel, period, f"{work}/facts", f"{work}/table",
                               f"{work}/changelog", f"{work}/quarantine")
    common.run_available(stream, fold, f"{work}/checkpoint")
    return keyed.consolidation_table(f"{work}/table").read(spark)


def read_changelog(spark: SparkSession, work: str) -> DataFrame:
    """Every change emitted so far, tagged with the micro-batch that emitted it."""
    path = f"{work.rstrip('/')}/changelog"
    schema = ("batch_id LONG, change STRING, tag_key STRING, tag_value STRING, channel STRING, "
              "period_start TIMESTAMP, period_end TIMESTAMP, sum_value DOUBLE, min_value DOUBLE, "
              "max_value DOUBLE, sample_count LONG")
    if not fs.exists(spark, path):
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).option("basePath", path).parquet(path).select(*CHANGE_COLUMNS)
