"""Mix sources to target weights by systematic sampling of whole documents.

Each document of a source expects ``target / source_size`` copies. The running sum of the
expected copies, shifted by one random offset per source, passes some integers at each
document, and the document is emitted once for each. Documents are lined up by size, so the
words taken miss the target by no more than about one document.

Everything here is DataFrame and SQL functions. A source's running sum is taken in two steps,
over thousands of slices of the line and then inside each slice, so no task holds a source.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tagrollup.llm.texts import BLANKS, free_name
from tagrollup.session import checkpointed

#: Sources in order of name weigh these in turn.
WEIGHTS = (5, 2, 1)
#: Slices for documents of like size.
SPLITS = 64


def count_words(text: Column) -> Column:
    """Number of words; 0 for null."""
    spaced = text
    for blank in BLANKS[1:]:
        spaced = F.replace(spaced, F.lit(blank), F.lit(" "))
    return F.coalesce(F.size(F.array_remove(F.split(spaced, " "), "")), F.lit(0)).cast("bigint")


def source_targets(sizes: DataFrame, share: float = 1.5, most: float = 2.0,
                   weights: tuple[int, ...] = WEIGHTS) -> DataFrame:
    """``(source, source_size, target)`` from ``(source, size)``: words each source should give.

    The sources share ``share`` times all words by weight. A source stops at ``most`` times its
    own words, and the others share what it leaves, until none is above. That is the level L at
    which the sum of ``min(weight * L, limit)`` reaches the total. Sources fill up in order of
    ``limit / weight``, so the level follows from running sums over one row per source.
    """
    total = sizes.groupBy("source").agg(F.sum("size").cast("bigint").alias("source_size"))
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    turn = (F.row_number().over(by_name) - 1) % len(weights)
    ranked = total.withColumn("weight", F.element_at(F.array(*map(F.lit, weights)), turn + 1).cast("double"))
    ranked = ranked.withColumn("limit", F.col("source_size") * most)
    fills = Window.orderBy(F.col("limit") / F.col("weight"), F.col("source").asc_nulls_last())
    everything = Window.partitionBy()
    filled = F.coalesce(F.sum("limit").over(fills.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0))
    open_weight = F.sum("weight").over(fills.rowsBetween(Window.currentRow, Window.unboundedFollowing))
    level = (F.sum("source_size").over(everything) * share - filled) / open_weight
    levelled = ranked.withColumn("level", F.when(level * F.col("weight") <= F.col("limit"), level))
    # The first source that does not fill up gives the level for all; those after it give less.
    levelled = levelled.withColumn("level", F.max("level").over(everything))
    target = F.least(F.col("limit"), F.coalesce(F.col("level") * F.col("weight"), F.col("limit")))
    return levelled.select("source", "source_size", target.alias("target"))


def mix(docs: DataFrame, share: float = 1.5, most: float = 2.0, weights: tuple[int, ...] = WEIGHTS,
        seed: int = 42) -> DataFrame:
    """``(doc_id, source, size, source_size, target, copies)`` for every document.

    ``size`` counts words. A null source is a source of its own, last in order; a document
    without words has size 0 and is drawn like the rest. Rows that repeat are drawn
    separately, rows equal in ``doc_id`` and size in any order. The same rows and seed give the same copies.
    """
    sizes = checkpointed(docs.select("doc_id", "source", count_words(F.col("text")).alias("size")))
    like = F.floor(F.log2(F.col("size") + 1) * 16).cast("int")
    slices = sizes.withColumns({"like": like, "split": F.pmod(F.xxhash64("doc_id"), F.lit(SPLITS)).cast("int")})
    starts = slices.groupBy("source", "like", "split").agg(F.count("*").alias("n"))
    line = Window.partitionBy("source").orderBy("like", "split").rowsBetween(Window.unboundedPreceding, -1)
    starts = starts.withColumn("before", F.coalesce(F.sum("n").over(line), F.lit(0)))
    targets = source_targets(sizes, share, most, weights).withColumnRenamed("source", "_source")
    rate = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(F.lit(min(share, most)))
    offset = F.pmod(F.xxhash64(F.lit(seed), F.coalesce("_source", F.lit(""))), F.lit(1 << 20)) / (1 << 20)
    starts = starts.join(targets, F.col("source").eqNullSafe(F.col("_source"))).select(
        "_source", F.col("like").alias("_like"), F.col("split").alias("_split"),
        "before", "source_size", "target", rate.alias("rate"), offset.alias("offset"))
    placed = slices.withColumn("rank", F.row_number().over(
        Window.partitionBy("source", "like", "split").orderBy("doc_id", "size")))
    joined = placed.join(starts, F.col("source").eqNullSafe(F.col("_source")) & (F.col("like") == F.col("_like"))
                         & (F.col("split") == F.col("_split")))
    upto = F.col("before") + F.col("rank")
    crossed = F.floor(upto * F.col("rate") + F.col("offset")) - F.floor((upto - 1) * F.col("rate") + F.col("offset"))
    return joined.select("doc_id", "source", "size", "source_size", "target", crossed.cast("bigint").alias("copies"))


def mixed_documents(docs: DataFrame, **options) -> DataFrame:
    """The mix itself: every document as often as ``mix`` draws it. ``doc_id`` tells documents apart."""
    its_id, copy = free_name(docs, "_doc_id"), free_name(docs, "_copy")
    copies = mix(docs, **options).where("copies > 0").select(
        F.col("doc_id").alias(its_id), F.explode(F.sequence(F.lit(1), "copies")).alias(copy))
    return docs.join(copies, F.col("doc_id").eqNullSafe(F.col(its_id))).select(*docs.columns)
