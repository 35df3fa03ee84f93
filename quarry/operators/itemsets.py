"""Frequent itemsets: level-wise Apriori on Spark, and MLlib's parallel FP-growth.

Apriori here never materialises candidates on the driver. Each basket row carries the
frequent itemset it contains (``s``) and the items after its last one (``rest``); a level
extends ``s`` by each item of ``rest``, counts with a partial (map-side) aggregation and
keeps the extensions whose count reaches the threshold through a size-checked broadcast
semi-join. Identical baskets are merged into one weighted row first, which shrinks the
data by orders of magnitude for small vocabularies and defuses hot baskets.
"""

from __future__ import annotations

from collections.abc import Sequence
from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.functions.columns import as_fraction, exact_ceil_fraction
from quarry.operators.sizing import broadcast_if_small
from quarry.sources.storage import cut_lineage

_GROUP = "_group"


def _group_cols(by: Sequence[str]) -> list[str]:
    return list(by) if by else [_GROUP]


def _with_group(df: DataFrame, by: Sequence[str]) -> DataFrame:
    return df if by else df.withColumn(_GROUP, F.lit(0))


def basket_totals(baskets: DataFrame, min_support: float | Fraction, by: Sequence[str] = (),
                  items_col: str = "items", weight_col: str | None = None) -> DataFrame:
    """Per group: ``n_baskets`` (non-empty baskets) and the exact ``min_count = ceil(min_support * n)``."""
    keys = _group_cols(by)
    w = F.col(weight_col).cast("long") if weight_col else F.lit(1).cast("long")
    return (
        _with_group(baskets, by)
        .where(F.size(items_col) > 0)
        .groupBy(*keys)
        .agg(F.sum(w).alias("n_baskets"))
        .withColumn("min_count", F.greatest(exact_ceil_fraction(min_support, F.col("n_baskets")), F.lit(1)))
    )


def frequent_itemsets(
    baskets: DataFrame,
    min_support: float | Fraction,
    max_length: int | None = None,
    by: Sequence[str] = (),
    items_col: str = "items",
    weight_col: str | None = None,
) -> tuple[DataFrame, DataFrame]:
    """Mine every itemset whose basket count is at least ``ceil(min_support * N)``.

    ``baskets`` holds one row per basket (optionally per group ``by``) with a sorted array
    of distinct items; ``weight_col`` gives a basket multiplicity. Returns ``(itemsets,
    totals)``: itemsets has ``by..., items, length, freq, support``; totals has
    ``by..., n_baskets, min_count``. ``max_length=None`` mines until no itemset survives.
    """
    min_support = as_fraction(min_support)
    keys = _group_cols(by)
    w = F.col(weight_col).cast("long") if weight_col else F.lit(1).cast("long")
    raw = _with_group(baskets, by).select(*keys, F.col(items_col).alias("items"), w.alias("w"))
    # Merge identical baskets into one weighted row and checkpoint: every later step reads this.
    raw = cut_lineage(raw.where(F.size("items") > 0).groupBy(*keys, "items").agg(F.sum("w").alias("w")))

    totals = cut_lineage(basket_totals(raw, min_support, keys, "items", "w"))
    totals_b, _ = broadcast_if_small(totals)

    level1 = (
        raw.select(*keys, F.explode("items").alias("item"), "w")
        .groupBy(*keys, "item")
        .agg(F.sum("w").alias("freq"))
        .join(totals_b, keys)
        .where(F.col("freq") >= F.col("min_count"))
        .select(*keys, F.array("item").alias("items"), "freq")
    )
    level1 = cut_lineage(level1)
    found = [level1]

    if max_length is None or max_length >= 2:
        vocab = level1.groupBy(*keys).agg(F.collect_list(F.col("items")[0]).alias("vocab"))
        vocab_b, _ = broadcast_if_small(cut_lineage(vocab))
        # Keep frequent items only, then merge baskets that became identical.
        pruned = (
            raw.join(vocab_b, keys)
            .select(*keys, F.array_sort(F.array_intersect("items", "vocab")).alias("items"), "w")
            .where(F.size("items") >= 2)
            .groupBy(*keys, "items")
            .agg(F.sum("w").alias("w"))
        )
        frontier = pruned.select(
            *keys, "w", F.posexplode("items").alias("p", "x"), "items"
        ).select(
            *keys, "w",
            F.array("x").alias("s"),
            F.slice("items", F.col("p") + 2, F.size("items") - F.col("p") - 1).alias("rest"),
        ).where(F.size("rest") > 0)
        frontier = cut_lineage(frontier)

        length = 2
        while max_length is None or length <= max_length:
            extended = frontier.select(
                *keys, "w", "s", F.posexplode("rest").alias("p", "x"), "rest"
            ).select(
                *keys, "w",
                F.concat("s", F.array("x")).alias("s"),
                F.slice("rest", F.col("p") + 2, F.size("rest") - F.col("p") - 1).alias("rest"),
            )
            level = (
                extended.groupBy(*keys, "s")
                .agg(F.sum("w").alias("freq"))
                .join(totals_b, keys)
                .where(F.col("freq") >= F.col("min_count"))
                .select(*keys, F.col("s").alias("items"), "freq")
            )
            level = cut_lineage(level)
            level_b, n_level = broadcast_if_small(level)
            if n_level == 0:
                break
            found.append(level)
            if max_length is not None and length == max_length:
                break
            frontier = cut_lineage(
                extended.where(F.size("rest") > 0)
                .join(level_b.select(*keys, F.col("items").alias("s")), [*keys, "s"], "left_semi")
            )
            length += 1

    itemsets = found[0]
    for level in found[1:]:
        itemsets = itemsets.unionByName(level)
    itemsets = (
        itemsets.join(totals_b, keys)
        .select(
            *keys,
            "items",
            F.size("items").alias("length"),
            F.col("freq").cast("long").alias("freq"),
            (F.col("freq") / F.col("n_baskets")).alias("support"),
        )
    )
    if not by:
        itemsets, totals = itemsets.drop(_GROUP), totals.drop(_GROUP)
    return itemsets, totals


def frequent_pairs(baskets: DataFrame, min_support: float | Fraction, by: Sequence[str] = (),
                   items_col: str = "items", weight_col: str | None = None) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Items and item pairs found in at least ``ceil(min_support * N)`` baskets, and the totals.

    The same counts as :func:`frequent_itemsets` up to length 2, in far fewer Spark jobs, for
    callers that mine small windows again and again. Returns ``singles`` (``by..., item, freq``),
    ``pairs`` (``by..., a, b, freq`` with ``a < b``) and ``totals`` (``by..., n_baskets, min_count``).
    """
    keys = _group_cols(by)
    w = F.col(weight_col).cast("long") if weight_col else F.lit(1).cast("long")
    raw = _with_group(baskets, by).select(*keys, F.col(items_col).alias("items"), w.alias("w"))
    # Identical baskets become one weighted row; every later step reads this.
    raw = cut_lineage(raw.where(F.size("items") > 0).groupBy(*keys, "items").agg(F.sum("w").alias("w")))

    totals = cut_lineage(basket_totals(raw, min_support, keys, "items", "w"))
    totals_b, _ = broadcast_if_small(totals)
    singles = cut_lineage(
        raw.select(*keys, F.explode("items").alias("item"), "w")
        .groupBy(*keys, "item").agg(F.sum("w").alias("freq"))
        .join(totals_b, keys).where(F.col("freq") >= F.col("min_count")).select(*keys, "item", "freq"))
    # A frequent pair has frequent items only.
    vocab, _ = broadcast_if_small(cut_lineage(singles.groupBy(*keys).agg(F.collect_list("item").alias("vocab"))))
    firsts = raw.join(vocab, keys).select(*keys, F.array_sort(F.array_intersect("items", "vocab")).alias("items"), "w").select(
        *keys, "w", "items", F.posexplode("items").alias("p", "a"))
    pairs = firsts.select(*keys, "w", "a", F.explode(F.slice("items", F.col("p") + 2, F.size("items"))).alias("b"))
    pairs = (pairs.groupBy(*keys, "a", "b").agg(F.sum("w").alias("freq"))
             .join(totals_b, keys).where(F.col("freq") >= F.col("min_count")).select(*keys, "a", "b", "freq"))
    if not by:
        return singles.drop(_GROUP), pairs.drop(_GROUP), totals.drop(_GROUP)
    return singles, pairs, totals


def fpgrowth_itemsets(
    baskets: DataFrame,
    min_support: float | Fraction,
    items_col: str = "items",
    num_partitions: int | None = None,
) -> tuple[DataFrame, DataFrame]:
    """All frequent itemsets by MLlib's parallel FP-growth, with the same exact threshold.

    MLlib turns a fractional support into ``ceil(minSupport * N)``; passing
    ``(min_count - 0.5) / N`` makes that equal the exact ``ceil(min_support * N)``.
    Returns ``(itemsets, totals)`` shaped like :func:`frequent_itemsets`.
    """
    from pyspark.ml.fpm import FPGrowth

    data = baskets.select(F.col(items_col).alias("items")).where(F.size("items") > 0)
    data = cut_lineage(data)
    totals = basket_totals(data, min_support)
    row = totals.first()
    if row is None:  # no basket, no itemset
        nothing = data.limit(0).select("items", F.size("items").alias("length"), F.lit(0).cast("long").alias("freq"),
                                       F.lit(0.0).alias("support"))
        return nothing, totals
    n, min_count = int(row["n_baskets"]), int(row["min_count"])
    model = FPGrowth(itemsCol="items", minSupport=(min_count - 0.5) / n, minConfidence=1.0)
    if num_partitions:
        model = model.setNumPartitions(num_partitions)
    fitted = model.fit(data)
    itemsets = fitted.freqItemsets.select(
        F.array_sort("items").alias("items"),
        F.size("items").alias("length"),
        F.col("freq").cast("long").alias("freq"),
        (F.col("freq") / F.lit(n)).alias("support"),
    )
    return itemsets, totals
