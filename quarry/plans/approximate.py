"""Approximate answers in one pass: quantile, distinct-count and heavy-hitter sketches, sampling."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.functions.columns import as_lower_key, seeded_unit
from quarry.operators.baskets import build_baskets
from quarry.operators.itemsets import frequent_itemsets
from quarry.plans.common import attribute_pairs, lines
from quarry.sources.tables import read_table

# Relative rank error of the quantile sketch is 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 10_000


def approx_price_quantiles(spark: SparkSession, root: str) -> DataFrame:
    """Approximate quartiles and 90th percentile of unit prices per category (GK sketches)."""
    priced = lines(spark, root).where(F.col("unit_price").isNotNull()).select("product_id", "unit_price")
    cats = read_table(spark, root, "products").select("product_id", as_lower_key("category").alias("category"))
    data = priced.join(cats, "product_id", "left").select(
        F.coalesce("category", F.lit("unknown")).alias("category"), "unit_price")
    q = F.percentile_approx("unit_price", [0.25, 0.5, 0.75, 0.9], QUANTILE_ACCURACY)
    return data.groupBy("category").agg(F.count("*").alias("n"), q.alias("_q")).select(
        "category", "n", *[F.col("_q")[i].alias(name) for i, name in enumerate(["q25", "q50", "q75", "q90"])])


# HyperLogLog++ relative standard deviation; small cardinalities are counted exactly.
DISTINCT_RSD = 0.01
EXACT_BELOW = 64


def approx_distinct_shoppers(spark: SparkSession, root: str) -> DataFrame:
    """Approximate distinct known shoppers per product (HyperLogLog++), exact for small reach.

    Products whose sketch estimate is small are recounted exactly from their distinct
    (product, shopper) pairs; that set is bounded by EXACT_BELOW pairs per product.
    """
    bought = lines(spark, root).where(F.col("product_id").isNotNull()).select("receipt_id", "product_id")
    known = read_table(spark, root, "receipts").where(F.col("shopper_id").isNotNull()).select(
        "receipt_id", "shopper_id")
    joined = bought.join(known, "receipt_id")
    est = joined.groupBy("product_id").agg(
        F.count("*").alias("lines"), F.approx_count_distinct("shopper_id", DISTINCT_RSD).alias("_est"))
    small = est.where(F.col("_est") < EXACT_BELOW).select("product_id")
    exact = (joined.join(small, "product_id", "left_semi").select("product_id", "shopper_id").distinct()
             .groupBy("product_id").agg(F.count("*").alias("_exact")))
    return est.join(exact, "product_id", "left").select(
        "product_id", F.col("lines").cast("long").alias("lines"),
        F.least(F.coalesce("_exact", "_est"), F.col("lines")).cast("long").alias("shoppers_est"))


TOP_PRODUCTS = 20
TRACKED_ITEMS = 10_000


def approx_top_products(spark: SparkSession, root: str) -> DataFrame:
    """The twenty most frequent products in receipt lines by a one-pass frequent-items sketch."""
    sketch = F.expr(f"approx_top_k(product_id, {TOP_PRODUCTS}, {TRACKED_ITEMS})")
    top = lines(spark, root).where(F.col("product_id").isNotNull()).agg(sketch.alias("top"))
    ordered = top.select(F.expr(
        "array_sort(top, (l, r) -> CASE WHEN l.count > r.count THEN -1 WHEN l.count < r.count THEN 1 "
        "WHEN l.item < r.item THEN -1 WHEN l.item > r.item THEN 1 ELSE 0 END)").alias("top"))
    return ordered.select(F.posexplode("top").alias("pos", "e")).select(
        (F.col("pos") + 1).cast("int").alias("rank"), F.col("e.item").cast("long").alias("product_id"),
        F.col("e.count").cast("long").alias("count_est"))


SAMPLE_SEED = 7
SAMPLE_FRACTION = 0.1


def sampled_pair_support(spark: SparkSession, root: str) -> DataFrame:
    """Category pair supports estimated from a seeded 10% Bernoulli sample of baskets.

    The draw depends only on receipt_id and the seed, and is applied to the line scan
    before the catalogue join, so nine tenths of the lines never reach a shuffle.
    """
    pairs = attribute_pairs(spark, root, "category")
    sampled = pairs.where(seeded_unit(SAMPLE_SEED, F.col("receipt_id")) < SAMPLE_FRACTION)
    baskets = build_baskets(sampled, "receipt_id", "item").drop("size")
    itemsets, totals = frequent_itemsets(baskets, 0, max_length=2)
    n = totals.first()["n_baskets"] if totals.count() else 0
    return itemsets.where(F.col("length") == 2).select(
        F.col("items")[0].alias("a"), F.col("items")[1].alias("b"), F.col("support").alias("support_est"),
        F.lit(n).cast("long").alias("n_sampled"))
