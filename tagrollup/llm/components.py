"""Connected components of a graph held as a table of edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tagrollup.session import checkpointed


def connected_components(edges: DataFrame) -> DataFrame:
    """Map every node of ``edges(a, b)`` to the smallest node it reaches: ``(node, root)``.

    Alternating large-star and small-star steps: each step hangs neighbours onto the smallest
    node nearby, so the number of steps grows with the logarithm of a component's size. All
    state is a table of edges, checkpointed to the shared folder after each step; hubs are
    joined, never gathered. Edges with a null end and loops add nothing.
    """
    pairs = edges.where("a <> b").select(F.greatest("a", "b").alias("node"), F.least("a", "b").alias("root"))
    tree, before = checkpointed(pairs.distinct()), None
    while (now := _digest(tree)) != before:
        tree, before = checkpointed(_small_star(_large_star(tree))), now
    return tree


def _large_star(tree: DataFrame) -> DataFrame:
    both = tree.union(tree.select(F.col("root").alias("node"), F.col("node").alias("root")))
    least = both.groupBy("node").agg(F.least("node", F.min("root")).alias("least"))
    return both.where("root > node").join(least, "node").select(F.col("root").alias("node"),
                                                                F.col("least").alias("root"))


def _small_star(tree: DataFrame) -> DataFrame:
    least = tree.groupBy("node").agg(F.min("root").alias("least"))
    moved = tree.join(least, "node").where("root <> least").select(F.col("root").alias("node"),
                                                                   F.col("least").alias("root"))
    return moved.union(least.select("node", F.col("least").alias("root"))).distinct()


def _digest(tree: DataFrame) -> tuple:
    return tuple(tree.agg(F.count("*"), F.bit_xor(F.xxhash64("node", "root"))).first())
