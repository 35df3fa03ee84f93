"""Patterns in time order: which item groups take up after another one."""

from __future__ import annotations

from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.functions.columns import exact_ceil_fraction
from quarry.operators.sizing import broadcast_if_small
from quarry.sources.storage import cut_lineage


def followed_pairs(events: DataFrame, by: str, item: str, at: str, min_support: float | Fraction) -> DataFrame:
    """Ordered item pairs that enough groups (shoppers, say) show: the second strictly later than the first.

    A group shows (a, b) exactly when its first a is earlier than its last b, so each item of a
    group shrinks to two times and no events are joined with each other. Items that too few
    groups have at all are dropped before pairs are formed. The pair (a, a) is a repetition.

    Columns: ``first_item``, ``next_item``, ``n_pair`` groups with the pair, ``n_first`` groups
    with the first item and ``n_groups`` in all; pairs have at least ``ceil(min_support * n_groups)``.
    """
    spans = cut_lineage(events.groupBy(F.col(by).alias("g"), F.col(item).alias("item")).agg(
        F.min(at).alias("first"), F.max(at).alias("last")))
    n_groups = F.lit(spans.select("g").distinct().count()).cast("long")
    least = F.greatest(exact_ceil_fraction(min_support, n_groups), F.lit(1))
    frequent = cut_lineage(spans.groupBy("item").agg(F.count("*").alias("n_first")).where(F.col("n_first") >= least))
    known, _ = broadcast_if_small(frequent)
    held = spans.join(known.select("item"), "item").groupBy("g").agg(F.collect_list(F.struct("item", "first", "last")).alias("held"))
    pairs = held.select(F.explode("held").alias("a"), "held").select(
        F.col("a.item").alias("first_item"), F.explode(F.filter("held", lambda b: b["last"] > F.col("a.first"))).alias("b"))
    counted = pairs.groupBy("first_item", F.col("b.item").alias("next_item")).agg(F.count("*").alias("n_pair")).where(F.col("n_pair") >= least)
    return counted.join(known.withColumnRenamed("item", "first_item"), "first_item").select(
        "first_item", "next_item", "n_pair", "n_first", n_groups.alias("n_groups"))
