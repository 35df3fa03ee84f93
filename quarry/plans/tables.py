"""Table preparation jobs: ingestion of receipt lines and format conversion."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from quarry.sources import convert, ingest
from quarry.sources.storage import output_path
from quarry.sources.tables import SCHEMAS, read_table


def ingest_receipt_lines(spark: SparkSession, root: str) -> DataFrame:
    """Validate raw receipt lines, quarantine bad rows, write one clean line per key."""
    raw = read_table(spark, root, "receipt_lines")
    return ingest.ingest_receipt_lines(raw, output_path(spark, "receipt_lines_clean"),
                                       output_path(spark, "receipt_lines_quarantine"))


def convert_table(spark: SparkSession, root: str) -> DataFrame:
    """Receipts through CSV and JSON lines to Parquet under their declared schema, losing nothing."""
    receipts = read_table(spark, root, "receipts")
    return convert.round_trip(receipts, output_path(spark, "convert_table"), SCHEMAS["receipts"])
