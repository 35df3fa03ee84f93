"""Retail reports over receipts, receipt lines and the product catalogue."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quarry.functions.columns import as_lower_key, as_upper_key
from quarry.operators.forecast import forecast_weekly, whole_days
from quarry.operators.ranking import grouped_positions, top_k_per_group
from quarry.operators.shift import distribution_shift
from quarry.operators.sizing import broadcast_if_small, spread
from quarry.operators.stats import box_stats, histogram
from quarry.operators.tables import pivot_summary
from quarry.plans.common import distinct_lines, lines, product_attribute
from quarry.sources.storage import cut_lineage
from quarry.sources.tables import read_table


def receipts(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "receipts")


def daily_store_revenue(spark: SparkSession, root: str) -> DataFrame:
    """Receipts, distinct shoppers and revenue per store and calendar day."""
    r = receipts(spark, root).select(
        as_upper_key("store_code").alias("store"), F.to_date("opened_at").alias("day"),
        "shopper_id", "total_amount")
    return r.groupBy("store", "day").agg(
        F.count("*").alias("n_receipts"),
        F.countDistinct("shopper_id").alias("shoppers"),
        F.sum("total_amount").alias("revenue"),
    ).withColumn("avg_receipt", F.col("revenue") / F.col("n_receipts"))


def hourly_shopping_profile(spark: SparkSession, root: str) -> DataFrame:
    """Receipts per channel, ISO weekday (1 = Monday) and hour, with the channel share."""
    r = receipts(spark, root).select(
        as_lower_key("channel").alias("channel"),
        (F.weekday("opened_at") + 1).cast("int").alias("weekday"),
        F.hour("opened_at").cast("int").alias("hour"),
        "total_amount",
    )
    cells = r.groupBy("channel", "weekday", "hour").agg(
        F.count("*").alias("receipts"), F.avg("total_amount").alias("avg_amount"))
    # At most 168 cells per channel, so the per-channel total is a small window.
    share = F.col("receipts") / F.sum("receipts").over(Window.partitionBy("channel"))
    return cells.select("channel", "weekday", "hour", "receipts", share.alias("share"), "avg_amount")


def store_channel_pivot(spark: SparkSession, root: str) -> DataFrame:
    """Revenue per store with one column per sales channel and the store total."""
    r = receipts(spark, root).select(
        as_upper_key("store_code").alias("store"), as_lower_key("channel").alias("channel"), "total_amount")
    return pivot_summary(r, ["store"], "channel", ["store", "web", "app"], "total_amount",
                         names=["store_rev", "web_rev", "app_rev"], total_name="total_rev")


def returns_by_product(spark: SparkSession, root: str) -> DataFrame:
    """Returned and sold units per product, the return rate, and its rank within the category."""
    per_product = (
        distinct_lines(spark, root).where(F.col("product_id").isNotNull())
        .groupBy("product_id").agg(
            F.sum(F.when(F.col("quantity") > 0, F.col("quantity")).otherwise(0)).cast("long").alias("sold"),
            (-F.sum(F.when(F.col("quantity") < 0, F.col("quantity")).otherwise(0))).cast("long").alias("returned"),
        ).where(F.col("sold") > 0)
    )
    categories = read_table(spark, root, "products").select("product_id", as_lower_key("category").alias("category"))
    rated = per_product.join(categories, "product_id", "left").withColumn(
        "return_rate", F.col("returned") / F.col("sold"))
    placed = grouped_positions(rated, ["category"], [F.col("return_rate").desc(), F.col("product_id").asc()])
    return placed.select("product_id", "category", "sold", "returned", "return_rate",
                         (F.col("_start") + 1).cast("int").alias("rank"))


def top_products_per_category(spark: SparkSession, root: str) -> DataFrame:
    """The five best-selling products of each category by units, with their category share."""
    units = (distinct_lines(spark, root).where(F.col("product_id").isNotNull())
             .groupBy("product_id").agg(F.sum("quantity").cast("long").alias("units")))
    cats = product_attribute(spark, root, "category", unknown="unknown").withColumnRenamed("item", "category")
    per = cut_lineage(units.join(cats, "product_id"))
    totals, _ = broadcast_if_small(cut_lineage(per.groupBy("category").agg(F.sum("units").alias("total"))))
    top = top_k_per_group(per, ["category"], [F.col("units").desc(), F.col("product_id").asc()], 5)
    share = F.when(F.col("total") != 0, F.col("units") / F.col("total"))
    return top.join(totals, "category").select("category", "rank", "product_id", "units", share.alias("share"))


def price_deviations(spark: SparkSession, root: str) -> DataFrame:
    """Products sold at unit prices more than 50% away from their list price."""
    priced = distinct_lines(spark, root).where(F.col("unit_price").isNotNull()).select("product_id", "unit_price")
    listed = read_table(spark, root, "products").where(F.col("list_price") > 0).select("product_id", "list_price")
    ratio = F.col("unit_price") / F.col("list_price")
    deviates = F.abs(ratio - 1) > 0.5
    out = priced.join(listed, "product_id").groupBy("product_id", "list_price").agg(
        F.count("*").alias("lines"),
        F.sum(F.when(deviates, 1).otherwise(0)).cast("long").alias("deviating"),
        F.min(F.when(deviates, ratio)).alias("min_ratio"),
        F.max(F.when(deviates, ratio)).alias("max_ratio"),
    ).where(F.col("deviating") > 0)
    return out.select("product_id", "list_price", "lines", "deviating",
                      (F.col("deviating") / F.col("lines")).alias("share"), "min_ratio", "max_ratio")


def late_line_report(spark: SparkSession, root: str) -> DataFrame:
    """Per ingest day: rows, late rows (over an hour), repeated rows, missing product or price."""
    raw = lines(spark, root)
    # Collapse exact repeats with their multiplicity; every count below weighs by it.
    used = ["product_id", "unit_price", "event_ts", "ingest_ts"]
    grouped = raw.groupBy("receipt_id", "line_no").agg(F.count("*").alias("_m"), *(F.first(c).alias(c) for c in used))
    delay_us = F.timestamp_diff("MICROSECOND", F.col("event_ts"), F.col("ingest_ts"))
    late = F.col("ingest_ts") > F.col("event_ts") + F.expr("INTERVAL 1 HOUR")
    return grouped.groupBy(F.to_date("ingest_ts").alias("day")).agg(
        F.sum("_m").cast("long").alias("rows"),
        F.sum(F.when(late, F.col("_m")).otherwise(0)).cast("long").alias("late"),
        (F.sum("_m") - F.count("*")).cast("long").alias("repeats"),
        F.sum(F.when(F.col("product_id").isNull(), F.col("_m")).otherwise(0)).cast("long").alias("no_product"),
        F.sum(F.when(F.col("unit_price").isNull(), F.col("_m")).otherwise(0)).cast("long").alias("no_price"),
        F.max(F.floor(delay_us / F.lit(1_000_000))).cast("long").alias("max_delay_seconds"),
    )


def receipt_total_reconciliation(spark: SparkSession, root: str) -> DataFrame:
    """Error metrics between till totals and totals recomputed from each receipt's lines."""
    sold = lines(spark, root).select("receipt_id", "line_no", "quantity", "unit_price", "discount")
    keyed = spread(sold, "receipt_id").dropDuplicates(["receipt_id", "line_no"])
    amount = F.col("quantity") * F.coalesce("unit_price", F.lit(0.0)) * (1 - F.coalesce("discount", F.lit(0.0)))
    predicted = keyed.groupBy("receipt_id").agg(F.sum(amount).alias("predicted"))
    pairs = predicted.join(receipts(spark, root).select("receipt_id", F.col("total_amount").alias("actual")),
                           "receipt_id")
    err = F.col("predicted") - F.col("actual")
    stats = pairs.agg(
        F.count("*").alias("n"),
        F.sqrt(F.avg(err * err)).alias("rmse"),
        F.avg(F.abs(err)).alias("mae"),
        F.sum(err * err).alias("sse"),
        (F.var_pop("actual") * F.count("*")).alias("sst"),
        F.max(F.abs(err)).alias("max_abs_error"),
        # Prices and totals are decimal amounts: rounding the error to 6 places recovers its exact
        # value, so a receipt exactly one cent off never flips with the summation order.
        F.sum(F.when(F.round(F.abs(err), 6) > 0.01, 1).otherwise(0)).cast("long").alias("mismatches"),
    )
    return stats.select(
        F.col("n").cast("long").alias("n"), "rmse", "mae",
        F.when(F.col("sst") > 0, 1 - F.col("sse") / F.col("sst")).alias("r2"),
        "max_abs_error", "mismatches")


def receipt_amount_histogram(spark: SparkSession, root: str) -> DataFrame:
    """Receipt totals in twenty equal-width bins, empty bins included."""
    return histogram(receipts(spark, root), "total_amount", 20)


def price_box_stats(spark: SparkSession, root: str) -> DataFrame:
    """Box-plot numbers of line unit prices per product category."""
    priced = distinct_lines(spark, root).where(F.col("unit_price").isNotNull()).select("product_id", "unit_price")
    cats = read_table(spark, root, "products").select("product_id", as_lower_key("category").alias("category"))
    data = priced.join(cats, "product_id", "left").select(
        F.coalesce("category", F.lit("unknown")).alias("category"), "unit_price")
    return box_stats(data, "unit_price", ["category"])


def purchase_cohort_retention(spark: SparkSession, root: str) -> DataFrame:
    """How many shoppers of each first-purchase month buy again in each later month.

    A cohort has a row for every month up to the latest receipt, also for months in which
    none of its shoppers bought.
    """
    month = F.months_between(F.trunc("opened_at", "month"), F.lit("1970-01-01").cast("date")).cast("int")
    bought = read_table(spark, root, "receipts").where(F.col("shopper_id").isNotNull()).select("shopper_id", month.alias("month")).distinct()
    first = bought.groupBy("shopper_id").agg(F.min("month").alias("cohort"), F.collect_set("month").alias("months"))
    # One row per cohort and month from here on: a few thousand in a century of receipts.
    active = first.select("cohort", F.explode("months").alias("month")).groupBy("cohort", "month").agg(F.count("*").alias("active"))
    active = cut_lineage(active)
    last = active.agg(F.max("month")).first()[0] or 0
    cohorts = active.where(F.col("month") == F.col("cohort")).select("cohort", F.col("active").alias("shoppers"))
    grid = cohorts.withColumn("month", F.explode(F.sequence(F.col("cohort"), F.lit(last))))
    joined = grid.join(active, ["cohort", "month"], "left").withColumn("active", F.coalesce("active", F.lit(0).cast("long")))
    return joined.select(F.add_months(F.lit("1970-01-01").cast("date"), F.col("cohort")).alias("cohort"),
                         (F.col("month") - F.col("cohort")).alias("months_since"), "shoppers", "active",
                         (F.col("active") / F.col("shoppers")).alias("retention"))


FORECAST_FROM, FORECAST_DAYS = dt.date(2026, 6, 3), 28


def category_demand_forecast(spark: SparkSession, root: str) -> DataFrame:
    """Daily units of each category over the last four weeks, forecast from the days before, with the actual units.

    ``naive`` repeats the units of the latest earlier day of the same weekday.
    """
    sold = distinct_lines(spark, root).where(F.col("product_id").isNotNull()).select("product_id", F.to_date("event_ts").alias("day"), "quantity")
    daily = cut_lineage(sold.groupBy("product_id", "day").agg(F.sum("quantity").alias("value"))
                        .join(product_attribute(spark, root, "category", unknown="unknown"), "product_id")
                        .groupBy(F.col("item").alias("key"), "day").agg(F.sum("value").alias("value")))
    forecast = forecast_weekly(daily, FORECAST_FROM, FORECAST_DAYS)
    known = forecast.select("key").distinct()
    actual = whole_days(daily, known, FORECAST_FROM, FORECAST_DAYS).withColumnRenamed("value", "actual")
    last_week = whole_days(daily, known, FORECAST_FROM - dt.timedelta(days=7), 7).select(
        "key", F.weekday("day").alias("weekday"), F.col("value").alias("naive"))
    return forecast.join(actual, ["key", "day"]).withColumn("weekday", F.weekday("day")).join(last_week, ["key", "weekday"]).select(
        F.col("key").alias("category"), "day", "forecast", "naive", "actual")


def price_distribution_shift(spark: SparkSession, root: str) -> DataFrame:
    """For every product, whether its prices of 2026 are distributed differently from those of 2025."""
    year = F.year("event_ts")
    sold = distinct_lines(spark, root).where(
        F.col("product_id").isNotNull() & F.col("unit_price").isNotNull() & ~F.isnan("unit_price") & year.isin(2025, 2026))
    return distribution_shift(sold, "product_id", "unit_price", year == 2026).withColumnRenamed("key", "product_id")
