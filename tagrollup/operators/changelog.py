"""Rebuilding a consolidation table from its changelog, to check that consumers can rely on it."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..schemas import CONSOLIDATION_KEY, SUMMARY


def replay(changes: DataFrame) -> DataFrame:
    """The table that a consumer has after applying every change in the order of ``batch_id``.

    Only the latest change of a key matters, so a change that is delivered
    twice counts once, and one aggregation replays any number of batches.
    """
    latest = F.max_by(F.struct("change", *SUMMARY), "batch_id").alias("_last")
    return (changes.groupBy(*CONSOLIDATION_KEY).agg(latest).where("_last.change <> 'delete'")
            .select(*CONSOLIDATION_KEY, "_last.*").drop("change"))


def _agree(a: Column, b: Column, tolerance: float) -> Column:
    """Equal, both null, both NaN, or apart by no more than the tolerance, relative to the larger."""
    return a.eqNullSafe(b) | F.coalesce(F.abs(a - b) <= tolerance * F.greatest(F.abs(a), F.abs(b)), F.lit(False))


def compare(rebuilt: DataFrame, table: DataFrame, tolerance: float = 1e-9) -> DataFrame:
    """Every key of either table with the rebuilt values and a ``status``.

    ``same`` and ``differs`` are keys of both, ``changelog_only`` and
    ``table_only`` those of one.  Sums may differ by a relative ``tolerance``,
    since they are added up in any order.
    """
    left = rebuilt.select(*CONSOLIDATION_KEY, *SUMMARY, F.lit(True).alias("_rebuilt"))
    right = table.select(*CONSOLIDATION_KEY, *[F.col(c).alias(f"_{c}") for c in SUMMARY], F.lit(True).alias("_stored"))
    same = _agree(F.col("sum_value"), F.col("_sum_value"), tolerance)
    for c in SUMMARY[1:]:
        same = same & F.col(c).eqNullSafe(F.col(f"_{c}"))
    status = (F.when(F.col("_stored").isNull(), "changelog_only").when(F.col("_rebuilt").isNull(), "table_only")
              .when(same, "same").otherwise("differs"))
    return left.join(right, CONSOLIDATION_KEY, "full_outer").select(*CONSOLIDATION_KEY, *SUMMARY, status.alias("status"))
