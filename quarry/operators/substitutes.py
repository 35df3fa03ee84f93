"""Items that keep the same company in baskets but are rarely bought together."""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.operators.ranking import top_k_per_group
from quarry.operators.sizing import broadcast_if_small
from quarry.sources.storage import cut_lineage

BLOCK = 500


def pair_counts(baskets: DataFrame, min_count: int) -> DataFrame:
    """``a, b, together, n_a, n_b`` for items ``a < b`` that share a basket, each in at least ``min_count`` baskets."""
    held = baskets.select("basket", "item")
    single = cut_lineage(held.groupBy("item").agg(F.count("*").alias("n")).where(F.col("n") >= min_count))
    known, _ = broadcast_if_small(single)
    filled = held.join(known.select("item"), "item").groupBy("basket").agg(F.sort_array(F.collect_list("item")).alias("items"))
    # Equal baskets give their pairs once, with a weight.
    merged = filled.groupBy("items").agg(F.count("*").alias("w"))
    firsts = merged.select("w", "items", F.posexplode("items").alias("p", "a"))
    pairs = firsts.select("w", "a", F.explode(F.slice("items", F.col("p") + 2, F.size("items"))).alias("b"))
    counted = pairs.groupBy("a", "b").agg(F.sum("w").alias("together"))
    return counted.join(known.toDF("a", "n_a"), "a").join(known.toDF("b", "n_b"), "b")


def _best(items: np.ndarray, others: np.ndarray, similarity: np.ndarray, allowed: np.ndarray, k: int) -> pd.DataFrame:
    i, j = np.nonzero(allowed)
    found = pd.DataFrame({"item": items[i], "substitute": others[j], "similarity": similarity[i, j]})
    return found.sort_values(["item", "similarity", "substitute"], ascending=[True, False, True]).groupby("item").head(k)


def _compare_blocks(rows: pd.DataFrame, min_shared: int, k: int) -> pd.DataFrame:
    """The best ``k`` substitutes that the items of two blocks find in each other's block."""
    left, right, barred = (rows[rows["side"] == side] for side in range(3))
    same = rows["ba"].iloc[0] == rows["bb"].iloc[0]
    right = left if same else right
    a, b = np.unique(left["item"]), np.unique(right["item"])
    similarity, shared = np.zeros((len(a), len(b))), np.zeros((len(a), len(b)), np.int32)
    by_companion = {c: (np.searchsorted(b, part["item"]), part["weight"].to_numpy()) for c, part in right.groupby("companion")}
    for companion, part in left.groupby("companion"):
        if companion in by_companion:
            at, weight = by_companion[companion]
            cells = np.ix_(np.searchsorted(a, part["item"]), at)
            similarity[cells] += np.outer(part["weight"], weight)
            shared[cells] += 1
    allowed = (shared >= min_shared) & (a[:, None] != b[None, :])
    for one, other in (("item", "companion"), ("companion", "item")):
        inside = barred[barred[one].isin(a) & barred[other].isin(b)]
        allowed[np.searchsorted(a, inside[one]), np.searchsorted(b, inside[other])] = False
    similarity = np.round(similarity, 9)
    found = _best(a, b, similarity, allowed, k)
    return found if same else pd.concat([found, _best(b, a, similarity.T, allowed.T, k)])


def substitutes(baskets: DataFrame, k: int, min_together: int, min_shared: int) -> DataFrame:
    """Up to ``k`` substitutes of every item: ``item, rank, substitute, similarity, together``.

    ``baskets`` has distinct rows ``basket, item`` with whole-number items. The companions of an
    item share at least ``min_together`` baskets with it, at a lift above 1. Two items are alike
    by the cosine of their companions' log lifts; they are substitutes if they have ``min_shared``
    companions in common and a lift below 1 themselves. Ties go to the smaller item.

    Items are dealt into blocks, and a task compares two blocks, one companion at a time. An
    item that accompanies half of all others so costs one small matrix sum in each task, and
    no row is ever written for a pair of items that merely share a companion.
    """
    total = F.lit(baskets.select("basket").distinct().count()).cast("double")
    pairs = cut_lineage(pair_counts(baskets, min_together))
    lift = total * F.col("together") / (F.col("n_a").cast("double") * F.col("n_b"))
    friends = pairs.where((F.col("together") >= min_together) & (lift > 1)).select("a", "b", F.log(lift).alias("weight"))
    friends = friends.unionAll(friends.select("b", "a", "weight")).toDF("item", "companion", "weight")
    norms = friends.groupBy("item").agg(F.sqrt(F.sum(F.col("weight") * F.col("weight"))).alias("norm"), F.count("*").alias("n"))
    norms = cut_lineage(norms.where(F.col("n") >= min_shared).drop("n"))
    sized, n_items = broadcast_if_small(norms)
    friends = friends.join(sized, "item").select("item", "companion", (F.col("weight") / F.col("norm")).alias("weight"))

    blocks = max(1, math.ceil(n_items * 1.25 / BLOCK))
    block, other = F.pmod(F.xxhash64("item"), F.lit(blocks)), F.pmod(F.xxhash64("companion"), F.lit(blocks))
    dealt = friends.withColumn("block", block).withColumn("with", F.explode(F.sequence(F.lit(0), F.lit(blocks - 1)))).select(
        F.least("block", "with").alias("ba"), F.greatest("block", "with").alias("bb"),
        F.when(F.col("block") <= F.col("with"), 0).otherwise(1).alias("side"), "item", "companion", "weight")
    barred = pairs.where(lift >= 1).select(F.col("a").alias("item"), F.col("b").alias("companion")).select(
        F.least(block, other).alias("ba"), F.greatest(block, other).alias("bb"), F.lit(2).alias("side"), "item", "companion", F.lit(0.0).alias("weight"))
    # The rows are few and the work on them is not: a fixed number of partitions keeps them apart.
    tasks = dealt.unionAll(barred).repartition(blocks * (blocks + 1), "ba", "bb")
    found = tasks.groupBy("ba", "bb").applyInPandas(
        lambda rows: _compare_blocks(rows, min_shared, k), "item long, substitute long, similarity double")

    best = top_k_per_group(found, ["item"], [F.desc("similarity"), F.asc("substitute")], k)
    best = best.withColumns({"a": F.least("item", "substitute"), "b": F.greatest("item", "substitute")})
    return best.join(pairs.select("a", "b", "together"), ["a", "b"], "left").select(
        "item", "rank", "substitute", "similarity", F.coalesce("together", F.lit(0).cast("long")).alias("together"))
