"""Keyed tables on plain Parquet: upserts by key, replacing only touched partitions.

Parquet has no MERGE, so an upsert is: read only the partitions the batch
touches, drop the stored rows whose key the batch carries, add the batch
and overwrite those partitions dynamically.  Partitions are derived from the
key (channel and a day), so a batch touches few partitions and a rerun of
the same batch leaves the table unchanged.  The merged rows are first
written to a ``_pending`` folder inside the table, which readers skip.  An
overwrite removes a partition before the new one takes its place, so a stop
in between loses stored rows from the table, but not from ``_pending``: the
next upsert first puts a complete pending batch in place, and empties the
partitions that it leaves without rows.  The scheme assumes one writer at a
time and is not atomic across partitions.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from .. import schemas
from ..functions.time import DAY_US, Period, floor_div, micros
from ..session import checkpointed
from . import fs


def utc_day(ts: Column) -> Column:
    """The UTC calendar date of an instant as yyyy-MM-dd, whatever the session zone."""
    return F.date_from_unix_date(floor_div(micros(ts), DAY_US).cast("int")).cast("string")


def utc_day_text(epoch_us: int) -> str:
    """The UTC calendar date of an epoch-microsecond instant, as ``utc_day`` renders it."""
    from datetime import datetime, timezone

    return datetime.fromtimestamp(epoch_us // 1_000_000, tz=timezone.utc).strftime("%Y-%m-%d")


@dataclass(frozen=True)
class KeyedTable:
    """A Parquet table at ``path`` with a key and key-derived partition columns."""

    path: str
    schema: T.StructType
    key: tuple[str, ...]
    partitions: tuple[tuple[str, Callable[[], Column]], ...]
    sort: tuple[str, ...] = ()

    @property
    def partition_names(self) -> list[str]:
        return [name for name, _ in self.partitions]

    @property
    def columns(self) -> list[str]:
        return schemas.columns(self.schema)

    def _stored_schema(self) -> T.StructType:
        extra = [T.StructField(name, T.StringType()) for name in self.partition_names
                 if name not in self.columns]
        return T.StructType([*self.schema.fields, *extra])

    def exists(self, spark: SparkSession) -> bool:
        return fs.has_data(spark, self.path)

    def read_partitioned(self, spark: SparkSession) -> DataFrame:
        if not self.exists(spark):
            return spark.createDataFrame([], self._stored_schema())
        return (spark.read.schema(self._stored_schema()).option("basePath", self.path)
                .parquet(self.path))

    def read(self, spark: SparkSession, period: Period | None = None) -> DataFrame:
        """The stored rows in the table's own column order.

        With a period, only the day partitions that hold its instants are read.
        """
        rows = self.read_partitioned(spark)
        if period:
            rows = rows.where(F.col(self.partition_names[0]).between(
                utc_day_text(period.start_us), utc_day_text(period.end_us)))
        return rows.select(*self.columns)

    def with_partitions(self, rows: DataFrame) -> DataFrame:
        out = rows.select(*self.columns)
        for name, expr in self.partitions:
            if name not in self.columns:
                out = out.withColumn(name, expr())
        return out

    def _partition_key(self) -> Column:
        return F.concat_ws("\u0001", *[F.col(n).cast("string") for n in self.partition_names])

    def touched_partitions(self, rows: DataFrame) -> list[tuple[str, ...]]:
        # Partition values only: bounded by channels times days, never by rows.
        return [tuple(r) for r in rows.select(*self.partition_names).distinct().collect()]

    def restrict_to(self, stored: DataFrame, touched: list[tuple[str, ...]]) -> DataFrame:
        keys = ["\u0001".join(v) for v in touched]
        return stored.where(self._partition_key().isin(keys))

    def _write(self, rows: DataFrame, mode: str) -> None:
        # Rebalance lets adaptive execution split a large partition over several
        # files; sorting inside each file keeps row groups narrow on the sort
        # columns, so filters on them skip row groups through their statistics.
        out = (rows.select(*self.columns, *[n for n in self.partition_names if n not in self.columns])
               .hint("rebalance", *self.partition_names))
        if self.sort:
            out = out.sortWithinPartitions(*self.partition_names, *self.sort)
        (out.write.mode(mode).option("partitionOverwriteMode", "dynamic")
         .partitionBy(*self.partition_names).parquet(self.path))

    def _clear(self, spark: SparkSession, values: tuple[str, ...]) -> None:
        """Overwrite one partition with no rows, so that it holds nothing afterwards."""
        sub = "/".join(f"{n}={fs.escape_partition_value(v)}" for n, v in zip(self.partition_names, values))
        data = [f for f in self.schema.fields if f.name not in self.partition_names]
        spark.createDataFrame([], T.StructType(data)).write.mode("overwrite").parquet(f"{self.path}/{sub}")

    def _apply(self, spark: SparkSession, pending: str) -> None:
        """Put a pending batch in place: its rows, and nothing in partitions it leaves empty."""
        merged = spark.read.schema(self._stored_schema()).parquet(pending)
        remaining = set(self.touched_partitions(merged))
        self._write(merged, "overwrite")
        replaced = {tuple(values) for values in json.loads(fs.read_note(spark, f"{pending}/_replaced") or "[]")}
        for values in sorted(replaced - remaining):
            self._clear(spark, values)

    def finish_pending(self, spark: SparkSession) -> None:
        """Put in place what an interrupted run had merged but perhaps not finished.

        Writers do so themselves; jobs that read first call it before they read.
        """
        for batch in fs.partition_values(spark, f"{self.path}/_pending", "batch"):
            folder = f"{self.path}/_pending/batch={batch}"
            if fs.exists(spark, f"{folder}/_SUCCESS") and not fs.exists(spark, f"{folder}/_APPLIED"):
                self._apply(spark, folder)
                fs.mark(spark, f"{folder}/_APPLIED")

    def upsert(self, batch: DataFrame) -> DataFrame:
        """Insert the batch, replacing stored rows with the same key.

        The batch must hold one row per key.  Returns the batch rows as
        written, read from the checkpoint taken before the write.
        """
        return self.replace(batch)

    def replace(self, batch: DataFrame, scope: Column | None = None,
                scope_partitions: list[tuple[str, ...]] | None = None, keys: DataFrame | None = None) -> DataFrame:
        """Write the batch; stored rows with its keys, with one of ``keys``, or matching ``scope``, go.

        ``scope`` is a predicate on stored rows inside ``scope_partitions``
        (partition value tuples), and ``keys`` a frame of keys, that the batch
        supersedes as a whole, so rows the batch no longer produces are
        removed too.  All other rows stay untouched.
        """
        spark = batch.sparkSession
        self.finish_pending(spark)
        staged = checkpointed(self.with_partitions(batch))
        superseded = staged.select(*self.key)
        touched = set(self.touched_partitions(staged)) | set(scope_partitions or [])
        if keys is not None:
            touched |= {tuple(r) for r in keys.select(*[expr() for _, expr in self.partitions]).distinct().collect()}
            superseded = superseded.union(keys.select(*self.key))
        if not self.exists(spark):
            if staged.take(1):
                self._write(staged, "append")
            return staged.select(*self.columns)
        if not touched:
            return staged.select(*self.columns)
        stored = self.restrict_to(self.read_partitioned(spark), sorted(touched))
        kept = stored.join(superseded, list(self.key), "left_anti")
        if scope is not None:
            kept = kept.where(~F.coalesce(scope, F.lit(False)))
        pending = f"{self.path}/_pending/batch={uuid.uuid4().hex}"
        fs.write_note(spark, f"{pending}/_replaced", json.dumps(sorted(self.touched_partitions(stored))))
        kept.unionByName(staged).write.mode("append").parquet(pending)
        self._apply(spark, pending)
        fs.delete_own(spark, pending)
        return staged.select(*self.columns)

    def append_new(self, batch: DataFrame) -> DataFrame:
        """Add the batch rows whose key isn't stored yet; stored rows are never written again.

        For tables that only grow, partitioned so that a batch meets few
        earlier rows.  Rows that share a key within the batch are all added.
        Returns the batch.  An append that was stopped leaves whole rows or
        none, so adding the batch again completes it.
        """
        spark = batch.sparkSession
        staged, new = checkpointed(self.with_partitions(batch)), None
        if self.exists(spark):
            stored = self.restrict_to(self.read_partitioned(spark), sorted(self.touched_partitions(staged)))
            new = checkpointed(staged.join(stored.select(*self.key, *self.partition_names),
                                           [*self.key, *self.partition_names], "left_anti"))
        self._write(new or staged, "append")
        return staged.select(*self.columns)

    def changes(self, batch: DataFrame) -> DataFrame:
        """The batch rows that add a key or alter its values, with the stored values as ``old_<column>``.

        Two NaNs, or two nulls, are equal.  Only the partitions that the batch
        touches are read.  Upserting just these rows leaves the same table as
        upserting the whole batch, and rewrites no partition in vain.
        """
        spark = batch.sparkSession
        self.finish_pending(spark)
        staged = checkpointed(self.with_partitions(batch))
        values = [c for c in self.columns if c not in self.key]
        stored = self.restrict_to(self.read_partitioned(spark), sorted(self.touched_partitions(staged))).select(
            *self.key, *[F.col(c).alias(f"old_{c}") for c in values], F.lit(True).alias("_stored"))
        differs = F.col("_stored").isNull()
        for c in values:
            differs = differs | ~F.col(c).eqNullSafe(F.col(f"old_{c}"))
        return (staged.join(stored, list(self.key), "left").where(differs)
                .select(*self.columns, *[f"old_{c}" for c in values]))


def daily_store(path: str) -> KeyedTable:
    """The daily store keyed by (source, channel, date).

    Partitioned by the UTC day of ``date`` and sorted by channel and source
    inside each day: a load rewrites only the days it touches, and a
    one-channel scan skips other channels' row groups.
    """
    return KeyedTable(path, schemas.DAILY, tuple(schemas.DAILY_KEY),
                      (("day", lambda: utc_day(F.col("date"))),), ("channel", "source", "date"))


def consolidation_table(path: str) -> KeyedTable:
    """Day and range consolidations keyed by tag, channel and both bounds.

    Partitioned by the UTC day of ``period_end`` and sorted by channel and
    tag inside each day; a range row and the day row sharing its end share a
    partition but never a key.
    """
    return KeyedTable(path, schemas.CONSOLIDATION, tuple(schemas.CONSOLIDATION_KEY),
                      (("end_day", lambda: utc_day(F.col("period_end"))),), ("channel", "tag_key", "tag_value"))


def day_partitions(days_us: list[int]) -> list[tuple[str]]:
    """Partition values of the keyed tables for instants given in epoch microseconds."""
    return sorted({(utc_day_text(us),) for us in days_us})


def keyed_rows(path: str, schema: T.StructType, key: list[str], bucket_column: str,
               buckets: int = 64) -> KeyedTable:
    """A table keyed by an id, spread over hash buckets of that id."""
    return KeyedTable(path, schema, tuple(key),
                      (("bucket", lambda: F.pmod(F.xxhash64(F.col(bucket_column)), F.lit(buckets)).cast("string")),))


def tag_table(path: str) -> KeyedTable:
    """Tag rows keyed by their series, repeats kept; a batch brings all tags of its series."""
    return keyed_rows(path, schemas.TAGS, schemas.SERIES, "source")


def arrivals(path: str, schema: T.StructType, arrival: Callable[[], Column]) -> KeyedTable:
    """Lines keyed by ``line_id`` that only accumulate, partitioned by when or with what they arrived."""
    return KeyedTable(path, schema, ("line_id",), (("arrival", lambda: F.coalesce(arrival(), F.lit("unknown"))),))
