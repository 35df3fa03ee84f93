"""Cleaned views of the retail tables shared by several jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.functions.columns import as_lower_key
from quarry.operators.sizing import spread
from quarry.sources.tables import read_table


def lines(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "receipt_lines")


def distinct_lines(spark: SparkSession, root: str) -> DataFrame:
    """Receipt lines with repeats counted once.

    Rows that share receipt and line number are the same line, so only the key and the
    columns a job uses are read and shuffled.
    """
    return lines(spark, root).dropDuplicates(["receipt_id", "line_no"])


def product_attribute(spark: SparkSession, root: str, column: str, unknown: str | None = None) -> DataFrame:
    """``product_id, item``: a product column trimmed and lower-cased; nulls kept only as ``unknown``."""
    products = read_table(spark, root, "products")
    item = as_lower_key(column)
    if unknown is not None:
        item = F.coalesce(item, F.lit(unknown))
    out = products.select("product_id", item.alias("item"))
    return out if unknown is not None else out.where(F.col("item").isNotNull())


def attribute_pairs(spark: SparkSession, root: str, column: str) -> DataFrame:
    """Distinct ``receipt_id, item`` rows: a receipt's products mapped to a product attribute.

    Lines are shuffled once, by receipt: the distinct (receipt, product) rows, the distinct
    (receipt, item) rows and any later grouping by receipt all reuse that partitioning.
    Repeated lines and the hot carrier-bag product shrink before the catalogue join. The
    catalogue side is small and Spark broadcasts it by its measured size; unknown products
    and null attributes drop out.
    """
    sold = lines(spark, root).where(F.col("product_id").isNotNull()).select("receipt_id", "product_id")
    receipt_products = spread(sold, "receipt_id").distinct()
    return (
        receipt_products.join(product_attribute(spark, root, column), "product_id")
        .select("receipt_id", "item")
        .distinct()
    )
