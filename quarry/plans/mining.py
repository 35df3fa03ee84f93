"""Market-basket jobs: baskets, frequent itemsets, association rules and recommendations."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quarry.functions.columns import as_lower_key
from quarry.operators.baskets import build_baskets as baskets_of
from quarry.operators.itemsets import fpgrowth_itemsets, frequent_itemsets
from quarry.operators.rules import association_rules, pair_rules, recommend
from quarry.operators.sizing import spread
from quarry.operators.stats import chi_square_tail
from quarry.plans.common import attribute_pairs, lines, product_attribute
from quarry.sources.storage import cut_lineage, output_path, source_key, write_table
from quarry.sources.tables import read_table

PAIR_SUPPORT = 0.01
PAIR_CONFIDENCE = 0.15


def receipt_baskets(spark: SparkSession, root: str) -> DataFrame:
    """``receipt_id, items, size``: the ascending distinct non-null products of each receipt.

    Lines are shuffled once, by receipt; de-duplication and the grouping reuse it.
    """
    by_receipt = spread(lines(spark, root).select("receipt_id", "product_id"), "receipt_id")
    return baskets_of(by_receipt, "receipt_id", "product_id").select(
        "receipt_id", "items", F.col("size").cast("int").alias("size"))


def build_baskets(spark: SparkSession, root: str) -> DataFrame:
    """One basket per receipt: the sorted set of distinct products bought."""
    return receipt_baskets(spark, root)


def basket_size_distribution(spark: SparkSession, root: str) -> DataFrame:
    """How many receipts hold one, two, three or more distinct products, with shares."""
    sizes = receipt_baskets(spark, root).groupBy("size").agg(F.count("*").alias("receipts"))
    # One row per distinct size (at most the catalogue size), so one task holds them all.
    whole = Window.partitionBy(F.lit(0))
    total = F.sum("receipts").over(whole)
    running = F.sum("receipts").over(
        whole.orderBy("size").rowsBetween(Window.unboundedPreceding, Window.currentRow))
    return sizes.select(
        F.col("size").cast("int").alias("size"),
        F.col("receipts").cast("long").alias("receipts"),
        (F.col("receipts") / total).alias("share"),
        (running / total).alias("cumulative_share"),
    )


def category_baskets(spark: SparkSession, root: str) -> DataFrame:
    """``receipt_id, items``: each receipt's distinct product categories (trimmed, lower-cased)."""
    return baskets_of(attribute_pairs(spark, root, "category"), "receipt_id", "item").drop("size")


def category_pair_rules(spark: SparkSession, root: str) -> DataFrame:
    """Which categories are bought together: pairs at 1% support, rules at 15% confidence.

    The rules are written to the ``category_pair_rules`` table and returned from it.
    """
    rules = pair_rules(category_baskets(spark, root), min_support=PAIR_SUPPORT, min_confidence=PAIR_CONFIDENCE)
    return write_table(rules, output_path(spark, "category_pair_rules"))


def apriori_itemsets(spark: SparkSession, root: str) -> DataFrame:
    """Frequent category itemsets of length 1 to 3 at 1% support, level by level."""
    itemsets, _ = frequent_itemsets(category_baskets(spark, root), 0.01, max_length=3)
    return itemsets.select("items", F.col("length").cast("int").alias("length"), "freq", "support")


def brand_baskets(spark: SparkSession, root: str) -> DataFrame:
    return baskets_of(attribute_pairs(spark, root, "brand"), "receipt_id", "item").drop("size")


BRAND_SUPPORT = 0.02
BRAND_CONFIDENCE = 0.5


def brand_itemsets(spark: SparkSession, root: str) -> DataFrame:
    """All frequent brand itemsets at 2% support, of any length."""
    itemsets, _ = frequent_itemsets(brand_baskets(spark, root), BRAND_SUPPORT)
    return itemsets.select("items", "freq", "support")


def brand_association_rules(spark: SparkSession, root: str) -> DataFrame:
    """Every brand rule at 50% confidence, multi-item consequents included."""
    itemsets, totals = frequent_itemsets(brand_baskets(spark, root), BRAND_SUPPORT)
    return association_rules(itemsets, totals, BRAND_CONFIDENCE)


PRODUCT_SUPPORT = 0.005
PRODUCT_CONFIDENCE = 0.3


def mine_product_rules(spark: SparkSession, baskets: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Frequent product itemsets (FP-growth) and every rule from them, both written to tables."""
    itemsets, totals = fpgrowth_itemsets(baskets, PRODUCT_SUPPORT)
    itemsets = write_table(itemsets, output_path(spark, "product_itemsets"))
    rules = association_rules(itemsets, totals, PRODUCT_CONFIDENCE)
    rules = write_table(rules, output_path(spark, "product_association_rules"))
    return itemsets, rules


def product_association_rules(spark: SparkSession, root: str) -> DataFrame:
    """All frequent product itemsets of any length and every rule derived from them."""
    return mine_product_rules(spark, receipt_baskets(spark, root))[1]


def recommend_products(spark: SparkSession, root: str) -> DataFrame:
    """Up to three missing products per receipt, ranked by the confidence of applying rules."""
    baskets = cut_lineage(receipt_baskets(spark, root))
    _, rules = mine_product_rules(spark, baskets)
    suggestions = recommend(baskets, rules, 3, basket_col="receipt_id", item_name="product_id")
    return write_table(suggestions, output_path(spark, "product_suggestions"))


def category_cooccurrence(spark: SparkSession, root: str) -> DataFrame:
    """The full category co-occurrence matrix with per-category counts and Jaccard index."""
    itemsets, _ = frequent_itemsets(category_baskets(spark, root), 0, max_length=2)
    singles = itemsets.where(F.col("length") == 1).select(F.col("items")[0].alias("item"), "freq")
    pairs = itemsets.where(F.col("length") == 2).select(
        F.col("items")[0].alias("a"), F.col("items")[1].alias("b"), F.col("freq").alias("both"))
    both_ways = pairs.unionByName(pairs.select(F.col("b").alias("a"), F.col("a").alias("b"), "both"))
    ca = singles.select(F.col("item").alias("a"), F.col("freq").alias("count_a"))
    cb = singles.select(F.col("item").alias("b"), F.col("freq").alias("count_b"))
    return both_ways.join(ca, "a").join(cb, "b").select(
        "a", "b", "both", "count_a", "count_b",
        (F.col("both") / (F.col("count_a") + F.col("count_b") - F.col("both"))).alias("jaccard"),
    )


def category_rules_by_channel(spark: SparkSession, root: str) -> DataFrame:
    """Category pair rules mined separately within each sales channel."""
    receipts = read_table(spark, root, "receipts").select(
        "receipt_id", as_lower_key("channel").alias("channel"))
    pairs = attribute_pairs(spark, root, "category").join(receipts, "receipt_id")
    baskets = baskets_of(pairs, "receipt_id", "item", by=("channel",))
    return pair_rules(baskets, by=("channel",), min_support=PAIR_SUPPORT, min_confidence=PAIR_CONFIDENCE)


def rule_drift(spark: SparkSession, root: str) -> DataFrame:
    """Category pair rules of 2025 against the first half of 2026: strengthened, new or gone."""
    first_seen = spread(lines(spark, root).select("receipt_id", "event_ts"), "receipt_id").groupBy("receipt_id").agg(F.min("event_ts").alias("first_ts"))
    period = first_seen.select(
        "receipt_id",
        F.when(F.year("first_ts") == 2025, F.lit("a"))
        .when(F.year("first_ts") == 2026, F.lit("b")).alias("period"),
    ).where(F.col("period").isNotNull())
    pairs = attribute_pairs(spark, root, "category").join(period, "receipt_id")
    rules = pair_rules(baskets_of(pairs, "receipt_id", "item", by=("period",)), by=("period",),
                       min_support=PAIR_SUPPORT, min_confidence=PAIR_CONFIDENCE)
    rules = cut_lineage(rules)
    a = rules.where(F.col("period") == "a").select(
        "antecedent", "consequent", F.col("confidence").alias("confidence_a"), F.col("lift").alias("lift_a"))
    b = rules.where(F.col("period") == "b").select(
        "antecedent", "consequent", F.col("confidence").alias("confidence_b"), F.col("lift").alias("lift_b"))
    joined = a.join(b, ["antecedent", "consequent"], "full_outer")
    return joined.select(
        "antecedent", "consequent", "confidence_a", "lift_a", "confidence_b", "lift_b",
        (F.col("lift_b") - F.col("lift_a")).alias("lift_change"),
        F.when(F.col("lift_a").isNotNull() & F.col("lift_b").isNotNull(), F.lit("both"))
        .when(F.col("lift_a").isNotNull(), F.lit("only_a"))
        .otherwise(F.lit("only_b")).alias("status"),
    )


def spend_band_rules(spark: SparkSession, root: str) -> DataFrame:
    """Quantitative rules: one or two categories -> the receipt's spend quartile band.

    A receipt whose lines have no known category still counts as a basket that holds its band.
    """
    from quarry.operators.stats import exact_percentiles

    receipts = read_table(spark, root, "receipts").select("receipt_id", "total_amount")
    cuts = exact_percentiles(receipts, "total_amount", [0.25, 0.5, 0.75]).first()
    c1, c2, c3 = (float(cuts[q]) if cuts[q] is not None else 0.0 for q in ("q0", "q1", "q2"))
    amount = F.col("total_amount")
    band = (F.when(amount < c1, "spend:q1").when(amount < c2, "spend:q2")
            .when(amount < c3, "spend:q3").otherwise("spend:q4"))
    sold = lines(spark, root).select("receipt_id").distinct()
    bands = receipts.where(amount.isNotNull()).select("receipt_id", band.alias("item")).join(sold, "receipt_id", "left_semi")
    cats = attribute_pairs(spark, root, "category").select("receipt_id", "item").join(receipts, "receipt_id", "left_semi")
    baskets = baskets_of(cats.unionByName(bands), "receipt_id", "item").drop("size")
    itemsets, totals = frequent_itemsets(baskets, 0.01, max_length=3)
    rules = association_rules(itemsets, totals, 0.3)
    is_band = F.col("consequent")[0].startswith("spend:")
    no_band_in_x = F.size(F.filter("antecedent", lambda x: x.startswith("spend:"))) == 0
    return rules.where((F.size("consequent") == 1) & is_band & no_band_in_x).select(
        "antecedent", F.col("consequent")[0].alias("band"),
        "freq", "support", "confidence", "lift", "conviction",
    )


def upsert_receipt_baskets(spark: SparkSession, root: str) -> DataFrame:
    """Keep the receipt basket table current by merging daily batches of lines, keyed by receipt."""
    from quarry.streaming.incremental import upsert_batches

    return upsert_batches(spark, lines(spark, root), output_path(spark, "receipt_baskets", source_key(root)))


def incremental_brand_itemsets(spark: SparkSession, root: str) -> DataFrame:
    """Brand itemsets at 2% support kept current as receipt lines arrive in daily batches.

    A batch is a calendar date of arrival (ingest_ts). Each run applies the batches not yet
    applied, reading only their lines, and stores the itemset table as of every batch; the
    result is the table after the latest batch, equal to :func:`brand_itemsets` over all
    lines that have arrived.
    """
    from quarry.streaming.incremental_itemsets import itemsets_after, update_itemsets

    sold = lines(spark, root).select(F.col("receipt_id").alias("basket"), "product_id", F.col("ingest_ts").alias("ts"))
    brands = product_attribute(spark, root, "brand")
    state = output_path(spark, "incremental_brand_itemsets", source_key(root))
    latest = update_itemsets(spark, sold, state, BRAND_SUPPORT, to_pairs=lambda new: new.join(brands, "product_id").drop("product_id"))
    return itemsets_after(spark, state, latest)


CLOSED_SUPPORT = 0.001


def closed_brand_itemsets(spark: SparkSession, root: str) -> DataFrame:
    """Frequent brand itemsets that no larger itemset matches in count, at 0.1% support.

    They are far fewer than all frequent itemsets and still give the count of each.
    """
    itemsets, _ = frequent_itemsets(brand_baskets(spark, root), CLOSED_SUPPORT)
    itemsets = cut_lineage(itemsets.select("items", "freq", "support"))
    # A larger itemset with the same count is frequent too, so one more item is all to look at.
    covered = itemsets.where(F.size("items") > 1).select(
        F.explode(F.transform("items", lambda item: F.array_remove("items", item))).alias("items"), "freq").distinct()
    return itemsets.join(covered, ["items", "freq"], "left_anti").select("items", "freq", "support")


def category_rule_significance(spark: SparkSession, root: str) -> DataFrame:
    """Chi-square statistic and p-value of every category pair rule, to tell associations from chance."""
    rules = category_pair_rules(spark, root)
    counted = rules.withColumns({"n": F.round(F.col("freq") / F.col("support")), "x": F.round(F.col("freq") / F.col("confidence"))})
    counted = counted.withColumn("y", F.round(F.col("confidence") / F.col("lift") * F.col("n")))
    n, x, y = F.col("n"), F.col("x"), F.col("y")
    # The sum over the four cells of the two-by-two table; the same for a rule and its reverse.
    statistic = F.try_divide(n * (F.col("freq") * n - x * y) ** 2, (x * (n - x)) * (y * (n - y)))
    tested = counted.withColumn("statistic", F.when(statistic < 1e-9, 0.0).otherwise(statistic))
    p_value = chi_square_tail("statistic")
    return tested.select("antecedent", "consequent", "freq", "lift", "statistic", p_value.alias("p_value"))
