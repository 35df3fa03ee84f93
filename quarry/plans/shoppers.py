"""Shopper profiles: the feature table, descriptive statistics, preparation and encodings."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quarry.functions.columns import as_lower_key, nan_to_null, seeded_unit
from quarry.operators.ranking import top_k_per_group
from quarry.operators.sizing import broadcast_if_small, spread
from quarry.operators.stats import chi_square, correlation, describe, exact_percentiles
from quarry.operators.tables import most_frequent, quantile_bins, width_bins
from quarry.sources.storage import cut_lineage, materialise, output_path, write_table
from quarry.sources.tables import read_table

AS_OF = dt.date(2026, 7, 1)
AS_OF_YEAR = 2026

FEATURE_COLUMNS = ["frequency", "monetary", "recency_days", "tenure_days", "avg_basket", "age", "income"]


def shoppers(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "shoppers")


def is_training(shopper_id: str = "shopper_id"):
    """Training rows of the fixed split: shopper_id mod 5 != 0 (test rows are mod 5 = 0)."""
    return F.pmod(F.col(shopper_id), F.lit(5)) != 0


def shopper_feature_rows(spark: SparkSession, root: str) -> DataFrame:
    """One feature row per shopper from profile and purchase history (not stored).

    Anonymous receipts (null shopper) are filtered before any shuffle, so the null key
    never becomes a hot partition. Distinct products per receipt are counted once per
    receipt, then receipts aggregate per shopper.
    """
    products_per_receipt = (
        read_table(spark, root, "receipt_lines").where(F.col("product_id").isNotNull())
        .groupBy("receipt_id").agg(F.countDistinct("product_id").alias("n_products"))
    )
    known = read_table(spark, root, "receipts").where(F.col("shopper_id").isNotNull()).select(
        "receipt_id", "shopper_id", "opened_at", "total_amount")
    history = (
        known.join(products_per_receipt, "receipt_id", "left")
        .groupBy("shopper_id").agg(
            F.count("*").alias("frequency"),
            F.sum("total_amount").alias("monetary"),
            F.max("opened_at").alias("last_at"),
            F.avg(F.coalesce("n_products", F.lit(0))).alias("avg_basket"),
        )
    )
    as_of = F.lit(AS_OF)
    s = shoppers(spark, root)
    return s.join(history, "shopper_id", "left").select(
        "shopper_id",
        F.coalesce("frequency", F.lit(0)).cast("long").alias("frequency"),
        F.coalesce("monetary", F.lit(0.0)).alias("monetary"),
        F.datediff(as_of, F.to_date("last_at")).cast("int").alias("recency_days"),
        F.datediff(as_of, F.to_date("signup_at")).cast("int").alias("tenure_days"),
        "avg_basket",
        F.when(F.col("birth_year") >= 1910, F.lit(AS_OF_YEAR) - F.col("birth_year")).cast("int").alias("age"),
        nan_to_null("income").alias("income"),
        as_lower_key("region").alias("region"),
        as_lower_key("segment").alias("segment"),
        F.col("churned").cast("int").alias("churned"),
    )


def shopper_features(spark: SparkSession, root: str) -> DataFrame:
    """Build and store the shopper feature table."""
    return write_table(shopper_feature_rows(spark, root), output_path(spark, "shopper_features"))


def describe_shoppers(spark: SparkSession, root: str) -> DataFrame:
    """Count, missing, mean, deviation, extremes and quartiles of numeric columns per segment."""
    s = shoppers(spark, root).withColumn("segment", as_lower_key("segment"))
    return describe(s, ["income", "household_size", "birth_year"], by=["segment"])


def impute_shoppers(spark: SparkSession, root: str) -> DataFrame:
    """Missing income from the region median (then overall median), household size from the mode."""
    s = shoppers(spark, root).select(
        "shopper_id", as_lower_key("region").alias("region"), nan_to_null("income").alias("income"),
        "household_size")
    by_region = exact_percentiles(s, "income", [0.5], by=["region"]).select(
        F.col("region").alias("_region"), F.col("q0").alias("region_median"))
    by_region_b, _ = broadcast_if_small(cut_lineage(by_region))
    overall = exact_percentiles(s, "income", [0.5]).first()["q0"]
    mode_row = most_frequent(s.withColumn("_all", F.lit(0)), ["_all"], "household_size").first()
    mode = mode_row["household_size"] if mode_row else None
    joined = s.join(by_region_b, s["region"].eqNullSafe(by_region_b["_region"]), "left")
    return joined.select(
        "shopper_id", "region",
        F.coalesce("income", "region_median", F.lit(overall).cast("double")).alias("income_filled"),
        F.col("income").isNull().alias("income_was_missing"),
        F.coalesce("household_size", F.lit(mode).cast("int")).alias("household_filled"),
        F.col("household_size").isNull().alias("household_was_missing"),
    )


def discretize_income(spark: SparkSession, root: str) -> DataFrame:
    """Income in quartile bins (exact cut points) and five equal-width bins."""
    s = shoppers(spark, root).select("shopper_id", nan_to_null("income").alias("income"))
    cuts = exact_percentiles(s, "income", [0.25, 0.5, 0.75]).first()
    extremes = s.agg(F.min("income").alias("lo"), F.max("income").alias("hi")).first()
    if extremes["lo"] is None:
        return s.select("shopper_id", "income", F.lit(None).cast("int").alias("quartile_bin"),
                        F.lit(None).cast("int").alias("width_bin"))
    income = F.col("income")
    return s.select(
        "shopper_id", "income",
        quantile_bins(income, [cuts["q0"], cuts["q1"], cuts["q2"]]).alias("quartile_bin"),
        width_bins(income, extremes["lo"], extremes["hi"], 5).alias("width_bin"),
    )


def feature_correlation(spark: SparkSession, root: str) -> DataFrame:
    """Pearson correlation and covariance of every pair of shopper feature columns."""
    return correlation(shopper_feature_rows(spark, root), [*FEATURE_COLUMNS, "churned"])


def region_tier_chi_square(spark: SparkSession, root: str) -> DataFrame:
    """Uncorrected chi-square test of independence of region and loyalty tier."""
    s = shoppers(spark, root).select(as_lower_key("region").alias("region"),
                                     as_lower_key("loyalty_tier").alias("tier"))
    return chi_square(s, "region", "tier")


def churn_rate_by_attribute(spark: SparkSession, root: str) -> DataFrame:
    """Churn rate per value of region, segment, loyalty tier and app use, with lift."""
    s = shoppers(spark, root)
    unknown = F.lit("unknown")
    long = s.select(
        F.col("churned"),
        F.coalesce(as_lower_key("region"), unknown).alias("region"),
        F.coalesce(as_lower_key("segment"), unknown).alias("segment"),
        F.coalesce(as_lower_key("loyalty_tier"), unknown).alias("loyalty_tier"),
        F.when(F.col("app_user"), "true").when(~F.col("app_user"), "false").otherwise(unknown).alias("app_user"),
    ).unpivot(["churned"], ["region", "segment", "loyalty_tier", "app_user"], "attribute", "value")
    per = long.groupBy("attribute", "value").agg(
        F.count("*").alias("shoppers"),
        F.sum(F.when(F.col("churned") == 1, 1).otherwise(0)).cast("long").alias("churned"))
    overall = s.agg(F.avg(F.when(F.col("churned") == 1, 1.0).otherwise(0.0)).alias("r")).first()["r"]
    rate = F.col("churned") / F.col("shoppers")
    lift = rate / F.lit(overall) if overall else F.lit(None).cast("double")
    return per.select("attribute", "value", "shoppers", "churned", rate.alias("rate"), lift.alias("lift"))


def split_rows(spark: SparkSession, root: str) -> DataFrame:
    """Seeded hash split into train (70%), validation (15%) and test (15%)."""
    u = seeded_unit(42, F.col("shopper_id"))
    return shoppers(spark, root).select("shopper_id", u.alias("u")).withColumn(
        "split", F.when(F.col("u") < 0.7, "train").when(F.col("u") < 0.85, "validation").otherwise("test"))


def encode_categories(spark: SparkSession, root: str) -> DataFrame:
    """Ordinal and one-hot codes of region and segment, vocabulary learnt on training rows."""
    s = shoppers(spark, root).select(
        "shopper_id", as_lower_key("region").alias("region"), as_lower_key("segment").alias("segment"))
    out = s
    for col in ("region", "segment"):
        vocab = s.where(is_training() & F.col(col).isNotNull()).select(col).distinct()
        # The vocabulary is one row per distinct value, so ranking it in one task is fine.
        vocab = vocab.withColumn(f"{col}_i", (F.row_number().over(Window.partitionBy(F.lit(0)).orderBy(col)) - 1))
        vocab_b, k = broadcast_if_small(cut_lineage(vocab))
        index = F.coalesce(F.col(f"{col}_i"), F.lit(k)).cast("int")
        out = out.join(vocab_b, col, "left").withColumn(f"{col}_index", index).withColumn(
            f"{col}_onehot", one_hot(F.col(f"{col}_index"), k))
    return out.select("shopper_id", "region_index", "region_onehot", "segment_index", "segment_onehot")


def one_hot(index, k: int):
    """Array of length k + 1 with 1.0 at ``index`` and 0.0 elsewhere."""
    return F.transform(F.sequence(F.lit(0), F.lit(k)), lambda i: F.when(i == index, 1.0).otherwise(0.0))


def scale_features(spark: SparkSession, root: str) -> DataFrame:
    """Standardised features with means and deviations fitted on training rows only."""
    cols = ["frequency", "monetary", "recency_days", "tenure_days", "income"]
    rows = shopper_feature_rows(spark, root)
    stats = rows.where(is_training()).agg(
        *[F.avg(c).alias(f"m_{c}") for c in cols], *[F.stddev_samp(c).alias(f"s_{c}") for c in cols]).first()
    out = []
    for c in cols:
        mean, sd = stats[f"m_{c}"], stats[f"s_{c}"]
        if mean is None or sd is None or sd == 0:
            z = F.when(F.col(c).isNotNull(), F.lit(0.0))
        else:
            z = (F.col(c) - F.lit(mean)) / F.lit(sd)
        out.append(z.alias(f"z_{c}"))
    return rows.select("shopper_id", *out)


def evaluate_churn_rule(spark: SparkSession, root: str) -> DataFrame:
    """Per-class precision, recall and F1 of the rule 'no visits or none in 180 days'."""
    from quarry.operators.models import classification_report

    rows = shopper_feature_rows(spark, root)
    predicted = F.when((F.col("frequency") == 0) | (F.col("recency_days") > 180), 1).otherwise(0)
    return classification_report(rows.select(F.col("churned").alias("label"), predicted.alias("prediction")),
                                 "label", "prediction", [0, 1])


def shopper_product_affinity(spark: SparkSession, root: str) -> DataFrame:
    """Top three categories per known shopper by lift of their spend share over everyone's.

    Lines are shuffled once by receipt: the repartition satisfies the de-duplication by
    (receipt, line), the roll-up to (receipt, category) and the join with the receipt
    headers, so no second exchange of line rows happens. The catalogue joins by broadcast
    when Spark measures it small. Per-category totals (one row per category) are
    broadcast after a size check; the share and the rank windows share one partitioning
    by shopper.
    """
    priced = read_table(spark, root, "receipt_lines").where(F.col("unit_price").isNotNull()).select(
        "receipt_id", "line_no", "product_id", "quantity", "unit_price", "discount")
    line_rows = spread(priced, "receipt_id").dropDuplicates(["receipt_id", "line_no"])
    category = F.coalesce(as_lower_key("category"), F.lit("unknown"))
    catalogue = read_table(spark, root, "products").select("product_id", category.alias("category"))
    spend = F.col("quantity") * F.col("unit_price") * (1 - F.coalesce("discount", F.lit(0.0)))
    per_receipt = (
        line_rows.join(catalogue, "product_id")
        .groupBy("receipt_id", "category").agg(F.sum(spend).alias("spend"))
    )
    known = read_table(spark, root, "receipts").where(F.col("shopper_id").isNotNull()).select(
        "receipt_id", "shopper_id")
    per_shopper = (per_receipt.join(known, "receipt_id")
                   .groupBy("shopper_id", "category").agg(F.sum("spend").alias("spend")))
    per_shopper = cut_lineage(per_shopper)
    overall = F.sum("category_spend").over(Window.partitionBy(F.lit(0)))
    # One row per category, so the overall sum runs over a handful of rows.
    base = (per_shopper.groupBy("category").agg(F.sum("spend").alias("category_spend"))
            .select("category", F.try_divide(F.col("category_spend"), overall).alias("base")))
    base_b, _ = broadcast_if_small(materialise(base))
    by_shopper = Window.partitionBy("shopper_id")
    shares = (
        per_shopper.withColumn("total", F.sum("spend").over(by_shopper))
        .withColumn("share", F.try_divide(F.col("spend"), F.col("total")))
        .where((F.col("total") > 0) & (F.col("share") > 0))
        .join(base_b, "category")
        .withColumn("lift", F.try_divide(F.col("share"), F.col("base")))
    )
    ranked = top_k_per_group(shares, ["shopper_id"], [F.col("lift").desc_nulls_last(), F.col("category")], 3)
    return ranked.select("shopper_id", "rank", "category", "share", "lift")
