"""Approximate answers with bounded error and bounded memory.

Distinct series use HyperLogLog++ (``approx_count_distinct``) and quantiles
use Spark's Greenwald-Khanna ``percentile_approx``, both decomposable
aggregates.  Heavy sources use a Misra-Gries summary per partition, built in
Arrow batches, whose small summaries Spark then merges with a grouped sum.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..functions.time import Period
from ..session import checkpointed
from ..schemas import SERIES
from . import filters, joins
from .rollups import clean_tags

SUMMARY_SCHEMA = T.StructType([
    T.StructField("source", T.StringType()),
    T.StructField("lines", T.LongType()),
    T.StructField("seen", T.LongType()),
])


def approx_series_per_tag_value(daily: DataFrame, tags: DataFrame, channel: str, period: Period,
                                relative_error: float = 0.02) -> DataFrame:
    """Estimated distinct series behind each tag value of a range."""
    active = filters.scan_daily(daily, channel, period).select(*SERIES).distinct()
    matched = clean_tags(tags).join(active, SERIES, "left_semi")
    return matched.groupBy("tag_key", "tag_value", "channel").agg(
        F.approx_count_distinct("source", relative_error).cast("long").alias("series_estimate"))


#: A row's copies may be rounded by this share of the average number of copies in its group.
COPY_ROUNDING = 0.005


def weighted_quantiles(rows: DataFrame, by: str, value: str, copies: str, shares: list[float],
                       accuracy: int = 10_000) -> DataFrame:
    """``(by, n, q)``: quantiles of each group's values, every value counting ``copies`` times.

    ``n`` counts all copies exactly and ``q`` holds a value for each share,
    whose rank is within 1 % of ``n``.  Copies are rounded to multiples of a
    unit that is 1 in groups with few copies and grows with their average, so
    a group never takes more than about 200 times its rows, however many
    copies they stand for.
    """
    totals = rows.groupBy(by).agg(F.count("*").alias("_rows"), F.sum(copies).cast("long").alias("n"))
    unit = F.greatest(F.lit(1.0), F.col("n") / F.col("_rows") * COPY_ROUNDING)
    times = F.round(F.col(copies) / unit).cast("int")
    counted = rows.join(totals, by).withColumn("_times", times).where("_times > 0")
    return (counted.select(by, "n", value, F.explode(F.sequence(F.lit(1), "_times")))
            .groupBy(by, "n").agg(F.percentile_approx(value, shares, accuracy).alias("q")))


def approx_daily_sum_quantiles(daily: DataFrame, tags: DataFrame, channel: str, period: Period,
                               tag_key: str = "zipCode", accuracy: int = 10_000) -> DataFrame:
    """Median and 90th percentile of day-end volumes per value of one tag key.

    A volume counts once per copy of the tag row; see :func:`weighted_quantiles`.
    """
    facts = filters.filter_day_ends(filters.scan_daily(daily, channel, period), period)
    kept = filters.filter_tag_key(clean_tags(tags), tag_key)
    joined = joins.join_weighted_tags(facts, kept).where(~F.isnan("sum_value")).select("tag_value", "sum_value", "copies")
    found = weighted_quantiles(joined, "tag_value", "sum_value", "copies", [0.5, 0.9], accuracy)
    return found.select("tag_value", F.col("n").alias("facts"), F.col("q")[0].alias("p50"), F.col("q")[1].alias("p90"))


def approx_heavy_sources(parsed: DataFrame, threshold: float = 0.01) -> DataFrame:
    """Sources sending more than ``threshold`` of all lines, from one pass.

    Summed per-partition summaries undercount any source by at most
    ``N / (counters + 1)``.  A source is reported when its estimate plus
    that bound exceeds ``threshold * N``, so every source above the
    threshold is found. The counters grow as the threshold shrinks, so that
    no source below half the threshold can pass.
    """
    counters = math.ceil(4 / threshold)

    def misra_gries(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        """Misra-Gries summary of one partition's sources.

        Keeps at most ``counters`` candidates; every count is an underestimate
        by at most ``seen / (counters + 1)``.  Each Arrow batch is counted with
        one vectorised ``value_counts`` and folded into the summary.  Defined
        here so that it is shipped to the Python workers by value.
        """
        summary = pd.Series(dtype="int64")
        seen = 0
        for batch in batches:
            if batch.empty:
                continue
            seen += len(batch)
            summary = summary.add(batch["source"].value_counts(dropna=False), fill_value=0).astype("int64")
            if len(summary) > counters:
                cut = summary.nlargest(counters + 1).iloc[-1]
                summary = summary[summary > cut] - cut
        frame = pd.DataFrame({"source": summary.index.astype(object), "lines": summary.values.astype("int64")})
        frame["seen"] = 0
        yield pd.concat([frame, pd.DataFrame({"source": [None], "lines": [0], "seen": [seen]})],
                        ignore_index=True)

    sources = parsed.select(F.col("source").cast("string").alias("source"))
    summaries = sources.mapInPandas(misra_gries, SUMMARY_SCHEMA)
    merged = summaries.groupBy("source").agg(F.sum("lines").alias("lines"), F.sum("seen").alias("seen"))
    merged = checkpointed(merged)
    total = merged.select(F.sum("seen").cast("double")).scalar()
    slack = total / F.lit(counters + 1)
    return (merged.where(F.col("source").isNotNull() & (F.col("lines") + slack > total * F.lit(threshold)))
            .select("source", F.col("lines").cast("long").alias("lines_estimate")))
