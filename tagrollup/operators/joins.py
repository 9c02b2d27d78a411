"""Joining summaries to the tags of their series.

The join is an inner equi-join on ``(source, channel)`` with bag semantics:
a summary is repeated once per matching tag row, repeats included, and
unmatched rows on either side drop out.  No broadcast is forced: tags grow
with the number of series, so the join strategy is left to the optimizer
and to adaptive execution, which broadcasts only a side measured small.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..schemas import SERIES


def join_tags(summaries: DataFrame, tags: DataFrame) -> DataFrame:
    """Pair each summary with every tag row of exactly its series."""
    return summaries.join(tags.select(*SERIES, "tag_key", "tag_value"), SERIES, "inner")


def weighted_tags(tags: DataFrame, series: list[str] = SERIES) -> DataFrame:
    """Distinct tag rows with the number of copies of each (``copies``).

    Joining summaries to these instead of to every copy gives the same
    merges (sums and counts scaled by ``copies``) without repeating a
    summary once per copy, so a tag row copied a million times costs one
    joined row, not a million.
    """
    return tags.groupBy(*series, "tag_key", "tag_value").agg(F.count(F.lit(1)).cast("long").alias("copies"))


def join_weighted_tags(summaries: DataFrame, tags: DataFrame, series: list[str] = SERIES) -> DataFrame:
    """Pair each summary with each distinct tag row of its series, carrying ``copies``.

    ``series`` may name more columns that both sides must share.
    """
    return summaries.join(weighted_tags(tags, series), series, "inner")


def tag_pairs(tags: DataFrame, first_key: str, second_key: str,
              first_name: str, second_name: str) -> DataFrame:
    """Per series, each pair of a ``first_key`` value and a ``second_key`` value.

    Copies are counted before pairing, so each distinct pair appears once
    with ``copies`` = copies of the first times copies of the second: the
    number of row pairs that repeated tags would multiply into, without
    emitting them.
    """
    def side(key: str, name: str) -> DataFrame:
        return (tags.where(F.col("tag_key") == key)
                .groupBy(*SERIES, F.col("tag_value").alias(name))
                .agg(F.count(F.lit(1)).cast("long").alias(f"{name}_copies")))

    pairs = side(first_key, first_name).join(side(second_key, second_name), SERIES, "inner")
    return pairs.select(*SERIES, first_name, second_name,
                        (F.col(f"{first_name}_copies") * F.col(f"{second_name}_copies")).alias("copies"))
