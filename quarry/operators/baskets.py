"""Transactions to baskets: one sorted set of distinct items per transaction."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def basket_items(df: DataFrame, basket_col: str, item_col: str, by: Sequence[str] = ()) -> DataFrame:
    """Distinct (group..., basket, item) rows with null baskets and items dropped.

    De-duplicating before any grouping lets partial aggregation collapse repeated lines
    map-side, so even a basket holding a large share of all rows shuffles one row per item.
    """
    return (
        df.where(F.col(basket_col).isNotNull() & F.col(item_col).isNotNull())
        .select(*by, F.col(basket_col).alias("basket"), F.col(item_col).alias("item"))
        .distinct()
    )


def build_baskets(
    df: DataFrame,
    basket_col: str,
    item_col: str,
    by: Sequence[str] = (),
    items_name: str = "items",
) -> DataFrame:
    """One row per (group..., basket): ``items`` is the ascending array of distinct items, ``size`` its length."""
    pairs = basket_items(df, basket_col, item_col, by)
    return (
        pairs.groupBy(*by, "basket")
        .agg(F.array_sort(F.collect_list("item")).alias(items_name))
        .withColumnRenamed("basket", basket_col)
        .withColumn("size", F.size(items_name))
    )
