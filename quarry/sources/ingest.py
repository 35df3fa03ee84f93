"""Validated ingestion: declared schemas, quarantine of bad rows with a reason, clean tables.

Both jobs are reruns-safe: outputs are replaced as a whole, so the same input always
leaves the same clean and quarantine tables.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quarry.operators.sizing import broadcast_if_small
from quarry.operators.stats import exact_percentiles
from quarry.sources.storage import cut_lineage, write_table


def first_reason(checks: list[tuple[Column, str]]) -> Column:
    """The first failed check's reason, or null when the row passes every check."""
    expr = F.lit(None).cast("string")
    for ok, reason in reversed(checks):
        expr = F.when(~F.coalesce(ok, F.lit(False)), F.lit(reason)).otherwise(expr)
    return expr


def line_checks() -> list[tuple[Column, str]]:
    """Validity checks of a raw receipt line, in the order their reasons are reported."""
    return [
        (F.col("receipt_id").isNotNull(), "missing receipt_id"),
        (F.col("line_no").isNotNull(), "missing line_no"),
        (F.col("product_id").isNotNull(), "missing product_id"),
        (F.col("quantity").isNotNull(), "missing quantity"),
        (F.col("unit_price").isNotNull(), "missing unit_price"),
        (F.col("event_ts").isNotNull(), "missing event_ts"),
        (F.col("ingest_ts").isNotNull(), "missing ingest_ts"),
        (F.col("quantity") != 0, "zero quantity"),
        (F.col("unit_price") >= 0, "negative unit_price"),
        (F.col("discount").isNull() | F.col("discount").between(0, 1), "discount outside [0, 1]"),
    ]


def clean_receipt_lines(raw: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split raw lines into (clean, quarantine).

    Clean holds one row per (receipt_id, line_no) among valid rows: the latest ingest_ts,
    then the latest event_ts, then the largest unit_price. Null discount becomes 0,
    ``net_amount = quantity * unit_price * (1 - discount)``, ``event_date`` is the sale date.
    """
    checked = raw.withColumn("reason", first_reason(line_checks()))
    quarantine = checked.where(F.col("reason").isNotNull())
    valid = checked.where(F.col("reason").isNull()).drop("reason")
    cols = valid.columns
    kept = valid.groupBy("receipt_id", "line_no").agg(
        F.max_by(F.struct(*cols), F.struct("ingest_ts", "event_ts", "unit_price")).alias("_r")).select("_r.*")
    discount = F.coalesce("discount", F.lit(0.0))
    clean = kept.select(
        "receipt_id", "line_no", "product_id", "quantity", "unit_price", discount.alias("discount"),
        (F.col("quantity") * F.col("unit_price") * (1 - discount)).alias("net_amount"),
        "event_ts", "ingest_ts", F.to_date("event_ts").alias("event_date"), "note")
    return clean, quarantine


def ingest_receipt_lines(raw: DataFrame, clean_path: str, quarantine_path: str) -> DataFrame:
    """Write the clean line table (partitioned by event_date) and the quarantine table."""
    clean, quarantine = clean_receipt_lines(raw)
    write_table(quarantine, quarantine_path)
    return write_table(clean, clean_path, partition_by=["event_date"])


QUOTE_FACTOR = 5.0


def clean_quotes(raw: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split raw quotes into (valid, rejected) after dropping replays of a quote_id.

    A quote is valid when price is present and positive, size is positive, and price is
    within a factor of 5 of the exact median positive price of its symbol and trade date.
    """
    cols = raw.columns
    unique = raw.groupBy("quote_id").agg(
        F.min_by(F.struct(*cols), F.struct("received_at", *cols)).alias("_r")).select("_r.*")
    # Stored once: the medians and both results read it.
    unique = cut_lineage(unique.withColumn("trade_date", F.to_date("ts")))
    priced = unique.where(F.col("price") > 0)
    medians = exact_percentiles(priced, "price", [0.5], by=["symbol", "trade_date"]).select(
        "symbol", "trade_date", F.col("q0").alias("_median"))
    medians_b, _ = broadcast_if_small(cut_lineage(medians))
    checks = [
        (F.col("price").isNotNull(), "missing price"),
        (F.col("price") > 0, "price not positive"),
        (F.col("size") > 0, "size not positive"),
        ((F.col("price") <= QUOTE_FACTOR * F.col("_median")) & (F.col("price") * QUOTE_FACTOR >= F.col("_median")),
         "price far from the day's median"),
    ]
    checked = unique.join(medians_b, ["symbol", "trade_date"], "left").withColumn("reason", first_reason(checks))
    out_cols = [*cols, "trade_date"]
    valid = checked.where(F.col("reason").isNull()).select(*out_cols)
    rejected = checked.where(F.col("reason").isNotNull()).select(*out_cols, "reason")
    return valid, rejected


def ingest_quotes(raw: DataFrame, clean_path: str, quarantine_path: str) -> DataFrame:
    """Write clean ticks partitioned by trade_date and rejected ticks with their reason."""
    valid, rejected = clean_quotes(raw)
    write_table(rejected, quarantine_path)
    return write_table(valid, clean_path, partition_by=["trade_date"])
