"""Merging of (sum, min, max, count) summaries.

Merging takes the sum of sums, the least minimum, the greatest maximum and
the sum of counts as BIGINT.  Spark's ``min`` and ``max`` ignore nulls and
rank NaN above every number, which is the ordering the summaries need, and
all four are decomposable, so Spark merges partially before every shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def merge_columns(weight: str | None = None) -> list[Column]:
    """The four merges; with ``weight``, each row counts that many times.

    A weight stands for identical copies of a row: sums and counts scale
    by it, while the least minimum and greatest maximum do not change.
    """
    total = F.col("sum_value") if weight is None else F.col("sum_value") * F.col(weight)
    count = F.col("sample_count") if weight is None else F.col("sample_count") * F.col(weight)
    return [
        F.sum(total).alias("sum_value"),
        F.min("min_value").alias("min_value"),
        F.max("max_value").alias("max_value"),
        F.sum(count).cast("long").alias("sample_count"),
    ]


def same_double(a: Column, b: Column) -> Column:
    """Equality where two NaNs, or two nulls, are equal (Spark's NaN = NaN holds)."""
    return a.eqNullSafe(b)
