"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.sources.storage import cut_lineage


def _large_star(links: DataFrame) -> DataFrame:
    """Tie every larger neighbour of a node to the smallest node of its neighbourhood."""
    both = links.unionAll(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
    least = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("root"))
    return both.join(least, "a").filter("b > a").select(F.col("b").alias("a"), F.col("root").alias("b")).distinct()


def _small_star(links: DataFrame) -> DataFrame:
    """Tie a node and its smaller neighbours to the smallest of them (links have a > b)."""
    least = links.groupBy("a").agg(F.min("b").alias("root"))
    moved = links.join(least, "a").filter("b > root").select(F.col("b").alias("a"), F.col("root").alias("b"))
    return moved.unionAll(least.select("a", F.col("root").alias("b"))).distinct()


def connected_components(links: DataFrame) -> DataFrame:
    """Map every linked node to the smallest node it can reach: columns ``node``, ``root``.

    ``links`` has two columns ``a`` and ``b`` of one orderable type; direction, repeats and
    loops do not matter, and nodes without links do not appear. Alternating star
    contraction needs a number of rounds that grows with the logarithm of the component
    size; each round is stored, so a lost executor costs one round at most.
    """
    links = cut_lineage(links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).filter("a > b").distinct())
    mark = None
    while True:
        state = links.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b"))).first()
        if state == mark or not state[0]:
            return links.select(F.col("a").alias("node"), F.col("b").alias("root")).unionAll(
                links.select(F.col("b"), F.col("b")).distinct())
        mark = state
        links = cut_lineage(_small_star(_large_star(links)))
