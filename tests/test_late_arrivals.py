"""Incremental and streaming jobs on input that arrives late, in parts or after a pause (all rows made up)."""

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from quarry.operators.baskets import build_baskets
from quarry.operators.itemsets import frequent_itemsets
from quarry.sources.tables import SCHEMAS
from quarry.streaming.incremental import upsert_batches
from quarry.streaming.incremental_itemsets import itemsets_after, update_itemsets

DAY = dt.datetime(2025, 3, 3)


def at(day, hour):
    return DAY + dt.timedelta(days=day, hours=hour)


# Day 1 arrives in halves, day 0 gets a line after day 1 has been applied.
FIRST = [(1, 1, 10, at(0, 9), at(0, 9)), (2, 1, 10, at(1, 9), at(1, 9))]
LATER = [(2, 2, 11, at(1, 9), at(1, 20)), (3, 1, 12, at(0, 8), at(0, 8)), (1, 2, 11, at(0, 9), at(0, 23))]


def test_baskets_take_up_half_arrived_and_earlier_days(spark, tmp_path):
    schema = "receipt_id BIGINT, line_no INT, product_id BIGINT, event_ts TIMESTAMP_NTZ, ingest_ts TIMESTAMP_NTZ"
    state = f"{tmp_path}/state"
    upsert_batches(spark, spark.createDataFrame(FIRST, schema), state)
    for _ in range(2):
        found = upsert_batches(spark, spark.createDataFrame(FIRST + LATER, schema), state).collect()
        assert sorted((r.receipt_id, r.products, r.n_lines) for r in found) == [(1, [10, 11], 2), (2, [10, 11], 2), (3, [12], 1)]


def test_itemsets_take_up_half_arrived_and_earlier_days(spark, tmp_path):
    def pairs(rows):
        return spark.createDataFrame([(r[0], f"item {r[2]}", r[4]) for r in rows], "basket BIGINT, item STRING, ts TIMESTAMP_NTZ")

    state = f"{tmp_path}/state"
    update_itemsets(spark, pairs(FIRST), state, 0.3)
    latest = update_itemsets(spark, pairs(FIRST + LATER), state, 0.3)
    expected, _ = frequent_itemsets(build_baskets(pairs(FIRST + LATER), "basket", "item"), 0.3)
    assert sorted(map(tuple, itemsets_after(spark, state, latest).collect())) == sorted(
        map(tuple, expected.select("items", "freq", "support").collect()))


def feed(spark, folder, number, rows, table):
    """Add one file to a feed folder."""
    os.makedirs(folder, exist_ok=True)
    spark.createDataFrame(rows, SCHEMAS[table]).coalesce(1).write.parquet(f"{folder}-staged/{number}")
    part = next(f for f in os.listdir(f"{folder}-staged/{number}") if f.endswith(".parquet"))
    os.rename(f"{folder}-staged/{number}/{part}", f"{folder}/{number:03d}.parquet")


def records(table, rows):
    """Rows of a table from dictionaries; columns that are not given are null."""
    names = [c.split()[0] for c in SCHEMAS[table].split(",")]
    return [tuple(r.get(n) for n in names) for r in rows]
