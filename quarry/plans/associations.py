"""Associations in time, by store format, and how far mined rules reach."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quarry.functions.columns import as_lower_key, as_upper_key
from quarry.operators.asof import join_as_of
from quarry.operators.itemsets import frequent_itemsets
from quarry.operators.rules import association_rules, matched_baskets, pair_rules, redundant_rules
from quarry.operators.sequences import followed_pairs
from quarry.operators.sizing import broadcast_if_small
from quarry.operators.stats import chi_square_tail
from quarry.operators.substitutes import substitutes
from quarry.plans.common import lines
from quarry.plans.mining import (BRAND_CONFIDENCE, BRAND_SUPPORT, PAIR_CONFIDENCE, PAIR_SUPPORT, brand_baskets, category_baskets,
                                 mine_product_rules, receipt_baskets)
from quarry.sources.storage import cut_lineage, output_path, write_table
from quarry.sources.tables import read_table

SEQUENCE_SUPPORT = 0.005


def shopper_purchases(spark: SparkSession, root: str) -> DataFrame:
    """``shopper_id, receipt_id, opened_at, product_id``: distinct products on receipts of known shoppers."""
    sold = lines(spark, root).where(F.col("product_id").isNotNull()).select("receipt_id", "product_id").distinct()
    known = read_table(spark, root, "receipts").where(F.col("shopper_id").isNotNull()).select("receipt_id", "shopper_id", "opened_at")
    return sold.join(known, "receipt_id").select("shopper_id", "receipt_id", "opened_at", "product_id")


def sequential_product_patterns(spark: SparkSession, root: str) -> DataFrame:
    """Products that at least 0.5% of known shoppers buy on a later receipt than a given product."""
    pairs = followed_pairs(shopper_purchases(spark, root), "shopper_id", "product_id", "opened_at", SEQUENCE_SUPPORT)
    return pairs.select(F.col("first_item").alias("first_product"), F.col("next_item").alias("next_product"), F.col("n_pair").alias("shoppers"),
                        (F.col("n_pair") / F.col("n_groups")).alias("support"), (F.col("n_pair") / F.col("n_first")).alias("confidence"))


def basket_formats(spark: SparkSession, root: str) -> DataFrame:
    """``receipt_id, format``: format of the store as it was when the receipt was opened, if known."""
    visits = read_table(spark, root, "receipts").select("receipt_id", as_upper_key("store_code").alias("store"), "opened_at")
    stores = read_table(spark, root, "stores").select(
        as_upper_key("store_code").alias("store"), "store_id", "valid_from", as_lower_key("format").alias("format"))
    placed = join_as_of(visits, stores, key="store", at="opened_at", since="valid_from", tie="store_id")
    return placed.where(F.col("format").isNotNull()).select("receipt_id", "format")


def store_format_rule_gaps(spark: SparkSession, root: str) -> DataFrame:
    """How strongly each category pair rule holds in each store format, against all other formats.

    Baskets with equal categories are merged per format first, so rules meet a few thousand
    distinct baskets however many receipts there are.
    """
    baskets = cut_lineage(category_baskets(spark, root))
    rules = cut_lineage(pair_rules(baskets, PAIR_SUPPORT, PAIR_CONFIDENCE).select("antecedent", "consequent"))
    small, _ = broadcast_if_small(rules)
    merged = baskets.join(basket_formats(spark, root), "receipt_id").groupBy("format", "items").agg(F.count("*").alias("w"))
    held = merged.select("format", "items", "w", F.explode("items").alias("antecedent")).join(small, "antecedent")
    counts = held.groupBy("antecedent", "consequent", "format").agg(
        F.sum("w").alias("baskets"), F.sum(F.when(F.array_contains("items", F.col("consequent")), F.col("w")).otherwise(0)).alias("both"))
    # A rule has one row per store format.
    rule = Window.partitionBy("antecedent", "consequent")
    counts = counts.withColumns({"rest": F.sum("baskets").over(rule) - F.col("baskets"), "rest_both": F.sum("both").over(rule) - F.col("both")})
    n, m, x, y = (F.col(c).cast("double") for c in ("baskets", "rest", "both", "rest_both"))
    margins = n * m * (x + y) * (n + m - x - y)
    statistic = F.try_divide((n + m) * (x * (m - y) - y * (n - x)) ** 2, margins)
    return counts.select("format", "antecedent", "consequent", "baskets", (x / n).alias("confidence"),
                         F.try_divide(y, m).alias("rest_confidence"), chi_square_tail(statistic).alias("p_value"))


def basket_rule_coverage(spark: SparkSession, root: str) -> DataFrame:
    """Per channel, the share of receipts for which a product rule fires, and for which one suggests something."""
    baskets = cut_lineage(receipt_baskets(spark, root))
    _, rules = mine_product_rules(spark, baskets)
    matched = matched_baskets(baskets, rules, "receipt_id")
    receipts = read_table(spark, root, "receipts").select("receipt_id", as_lower_key("channel").alias("channel"))
    found = receipts.join(matched, "receipt_id", "left").groupBy("channel").agg(
        F.count("*").alias("receipts"), F.count("suggests").alias("fired"), F.count_if("suggests").alias("suggested"))
    return found.select("channel", "receipts", "fired", (F.col("fired") / F.col("receipts")).alias("coverage"),
                        "suggested", (F.col("suggested") / F.col("receipts")).alias("reach"))


def rule_set_overlap(spark: SparkSession, root: str) -> DataFrame:
    """Brand rules that a rule with fewer conditions covers; the others are written to ``brand_rules_short``."""
    itemsets, totals = frequent_itemsets(brand_baskets(spark, root), BRAND_SUPPORT)
    itemsets = cut_lineage(itemsets)
    rules = cut_lineage(association_rules(itemsets, totals, BRAND_CONFIDENCE))
    redundant = cut_lineage(redundant_rules(rules, itemsets))
    write_table(rules.join(redundant, ["antecedent", "consequent"], "left_anti"), output_path(spark, "brand_rules_short"))
    return redundant


SUBSTITUTES = 5


def product_substitutes(spark: SparkSession, root: str) -> DataFrame:
    """For each product up to five others that are bought with the same things, but rarely with it."""
    bought = lines(spark, root).where(F.col("product_id").isNotNull()).select(
        F.col("receipt_id").alias("basket"), F.col("product_id").alias("item")).distinct()
    found = substitutes(cut_lineage(bought), SUBSTITUTES, min_together=5, min_shared=3)
    return found.select(F.col("item").alias("product_id"), "rank", F.col("substitute").alias("substitute_id"), "similarity", "together")
