"""Product recommendations for known shoppers, learnt from what they and others bought."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.operators.ranking import global_positions, top_k_per_group
from quarry.operators.sequences import followed_pairs
from quarry.operators.sizing import broadcast_if_small
from quarry.plans.associations import shopper_purchases
from quarry.sources.storage import cut_lineage, output_path, write_table

PER_SHOPPER = 10
# Shoppers that must show a sequence of two products for it to be learnt.
SEQUENCE_SUPPORT = 0.002
# Standard errors by which a sequence must be more frequent than chance has it.
SURE = 3.0


def hold_out_latest(purchases: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Training purchases, and the latest basket of every shopper with two or more.

    Of receipts opened at once, the one with the larger id is the latest.
    """
    visit = F.struct("opened_at", "receipt_id")
    shopper = purchases.groupBy("shopper_id").agg(F.max(visit).alias("latest"), F.min(visit).alias("earliest"))
    marked = purchases.join(shopper, "shopper_id").withColumn(
        "held_out", (visit == F.col("latest")) & (F.col("latest") != F.col("earliest")))
    marked = cut_lineage(marked.drop("latest", "earliest"))
    return marked.where("not held_out").drop("held_out"), marked.where("held_out").select("shopper_id", "product_id")


def learn_followers(training: DataFrame, support: float = SEQUENCE_SUPPORT, sure: float = SURE) -> DataFrame:
    """``product_id, next_id, lift``: products bought after another one clearly more often than chance has it.

    Chance is the product of both products' shares of shoppers, scaled to how often sequences
    occur at all, so that neither popular products nor busy shoppers look like taste. A lift is
    taken down by its uncertainty; sequences within ``sure`` standard errors of chance are left out.
    """
    pairs = cut_lineage(followed_pairs(training, "shopper_id", "product_id", "opened_at", support).where("first_item != next_item"))
    buyers = training.select("shopper_id", "product_id").distinct().groupBy(F.col("product_id").alias("next_item")).agg(F.count("*").alias("n_next"))
    pairs = cut_lineage(pairs.join(buyers, "next_item").withColumn("chance", F.col("n_first") * F.col("n_next") / F.col("n_groups")))
    usual = pairs.agg(F.try_divide(F.sum("n_pair"), F.sum("chance"))).first()[0] or 1.0
    lift = (F.col("n_pair") - sure * F.sqrt("n_pair")) / (usual * F.col("chance"))
    return pairs.select(F.col("first_item").alias("product_id"), F.col("next_item").alias("next_id"), lift.alias("lift")).where("lift > 1")


def recommend_new(training: DataFrame, shoppers: DataFrame, followers: DataFrame, k: int = PER_SHOPPER) -> DataFrame:
    """The ``k`` best products for each of ``shoppers`` that they have not bought in ``training``.

    A product scores its share of shoppers, times the best lift that a product the shopper
    has bought gives it. Only products that can win are scored: those lifted by the shopper's
    own purchases, and the most popular ones, as many as the shopper may already have plus
    ``k``. Columns: ``shopper_id, rank, product_id, score``.
    """
    owned = cut_lineage(training.select("shopper_id", "product_id").distinct())
    popular = global_positions(owned.groupBy("product_id").agg(F.count("*").alias("buyers")), [F.desc("buyers"), F.asc("product_id")])
    n = F.lit(owned.select("shopper_id").distinct().count())
    popular = cut_lineage(popular.select("product_id", (F.col("buyers") / n).alias("share"), F.col("_start").alias("place")))
    history = owned.join(shoppers.select("shopper_id").distinct(), "shopper_id")
    reach = history.groupBy("shopper_id").agg((F.count("*") + k - 1).alias("reach"))
    ranked, _ = broadcast_if_small(popular)
    widely = reach.select("shopper_id", F.explode(F.sequence(F.lit(0).cast("long"), "reach")).alias("place")).join(ranked, "place").select(
        "shopper_id", "product_id", "share", F.lit(1.0).alias("lift"))
    learnt, _ = broadcast_if_small(cut_lineage(followers))
    taste = history.join(learnt, "product_id").groupBy("shopper_id", F.col("next_id").alias("product_id")).agg(F.max("lift").alias("lift"))
    taste = taste.join(ranked.drop("place"), "product_id").select("shopper_id", "product_id", "share", "lift")
    fresh = widely.unionAll(taste).join(history, ["shopper_id", "product_id"], "left_anti")
    scored = fresh.groupBy("shopper_id", "product_id").agg(F.max(F.col("share") * F.col("lift")).alias("score"))
    return top_k_per_group(scored, ["shopper_id"], [F.desc("score"), F.asc("product_id")], k).select("shopper_id", "rank", "product_id", "score")


def shopper_recommendations(spark: SparkSession, root: str) -> DataFrame:
    """Ten products new to each known shopper, with whether their latest, held-out basket has them."""
    training, latest = hold_out_latest(shopper_purchases(spark, root))
    found = recommend_new(training, latest, learn_followers(training))
    hits = latest.select("shopper_id", "product_id", F.lit(True).alias("found"))
    judged = found.join(hits, ["shopper_id", "product_id"], "left").select(
        "shopper_id", "rank", "product_id", "score", F.coalesce("found", F.lit(False)).alias("hit"))
    return write_table(judged, output_path(spark, "shopper_recommendations"))
