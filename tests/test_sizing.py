"""Shuffles whose tasks keep their size as tables grow."""

from pyspark.sql import functions as F

from quarry.operators import sizing
from quarry.plans.common import attribute_pairs
from quarry.sources.tables import SCHEMAS


def test_receipts_are_spread_over_more_tasks_as_lines_grow(spark, tmp_path, monkeypatch):
    sold = spark.range(20_000).selectExpr(
        "id div 2 AS receipt_id", "CAST(id % 2 AS INT) AS line_no", "id % 7 AS product_id", "1 AS quantity", "1.0D AS unit_price",
        "0.0D AS discount", "timestamp_ntz'2026-01-01' AS event_ts", "timestamp_ntz'2026-01-01' AS ingest_ts", "'' AS note")
    sold.write.parquet(f"{tmp_path}/receipt_lines.parquet")
    products = spark.createDataFrame([(i, f"p{i}", "b", f"c{i % 3}", 1.0, None) for i in range(7)], SCHEMAS["products"])
    products.write.parquet(f"{tmp_path}/products.parquet")
    monkeypatch.setattr(sizing, "PART_BYTES", 1000)
    pairs = attribute_pairs(spark, str(tmp_path), "category")
    tasks = pairs.groupBy(F.spark_partition_id().alias("task")).agg(F.count_distinct("receipt_id").alias("receipts")).collect()
    assert len(tasks) > 16 and max(t.receipts for t in tasks) < 1000
    assert sum(t.receipts for t in tasks) == 10_000
