"""Declared schemas of the input tables and a reader that never infers one."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

SCHEMAS: dict[str, str] = {
    "products": (
        "product_id BIGINT, product_name STRING, brand STRING, category STRING, "
        "list_price DOUBLE, launched_at TIMESTAMP_NTZ"
    ),
    "shoppers": (
        "shopper_id BIGINT, signup_at TIMESTAMP_NTZ, birth_year INT, region STRING, segment STRING, "
        "household_size INT, income DOUBLE, loyalty_tier STRING, app_user BOOLEAN, "
        "email_opt_in BOOLEAN, churned INT"
    ),
    "receipts": (
        "receipt_id BIGINT, shopper_id BIGINT, store_code STRING, opened_at TIMESTAMP_NTZ, "
        "channel STRING, payment STRING, total_amount DOUBLE"
    ),
    "receipt_lines": (
        "receipt_id BIGINT, line_no INT, product_id BIGINT, quantity INT, unit_price DOUBLE, "
        "discount DOUBLE, event_ts TIMESTAMP_NTZ, ingest_ts TIMESTAMP_NTZ, note STRING"
    ),
    "quotes": (
        "quote_id BIGINT, symbol STRING, ts TIMESTAMP_NTZ, price DOUBLE, size BIGINT, "
        "venue STRING, received_at TIMESTAMP_NTZ"
    ),
    "episode_steps": (
        "episode_id BIGINT, step INT, agent STRING, env STRING, action INT, reward DOUBLE, "
        "done BOOLEAN, logged_at TIMESTAMP_NTZ"
    ),
    "metric_log": (
        "run_id BIGINT, experiment STRING, tag STRING, step BIGINT, value DOUBLE, wall_time TIMESTAMP_NTZ"
    ),
    "stores": "store_id BIGINT, store_code STRING, region STRING, format STRING, floor_m2 INT, valid_from TIMESTAMP_NTZ",
    "images": "image_id BIGINT, path STRING, captured_at TIMESTAMP_NTZ, content BINARY",
}


def table_location(root: str, name: str) -> str:
    """Location of table ``name`` under a data folder holding one ``<name>.parquet`` per table."""
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one input table with its declared schema (columns are pruned by the scan)."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_location(root, name))
