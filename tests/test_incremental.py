"""Batch upserts of receipt baskets: order, repeats, reapplication and resumption change nothing."""

import datetime as dt
import os
import random
import tempfile

from pyspark.sql import functions as F

from quarry.streaming.incremental import apply_batch, basket_table, batch_baskets, compact, upsert_batches

SCHEMA = "receipt_id BIGINT, line_no INT, product_id BIGINT, event_ts TIMESTAMP_NTZ, ingest_ts TIMESTAMP_NTZ"


def sample_lines(spark):
    rng = random.Random(8)
    base = dt.datetime(2025, 3, 1, 9)
    rows = []
    for receipt in range(60):
        sold = base + dt.timedelta(hours=rng.randint(0, 100))
        for line in range(rng.randint(1, 4)):
            late = dt.timedelta(hours=rng.choice([0, 0, 0, 30, 50]))
            product = None if rng.random() < 0.1 else rng.randint(1, 9)
            rows.append((receipt, line, product, sold, sold + late))
    rows += rows[:15]  # exact repeats
    return spark.createDataFrame(rows, SCHEMA)


def one_build(lines):
    return batch_baskets(lines).select(
        "receipt_id", "products", F.size("line_nos").cast("long").alias("n_lines"), "first_event_ts", "last_ingest_ts")


def rows(df):
    return sorted(tuple(r) for r in df.collect())


def test_batches_equal_one_build_and_resume(spark):
    lines = sample_lines(spark)
    state = os.path.join(tempfile.mkdtemp(prefix="quarry-upsert-"), "state")
    upsert_batches(spark, lines, state, max_batches=2)
    final = upsert_batches(spark, lines, state)
    assert rows(final) == rows(one_build(lines))


def test_reapplying_a_batch_changes_nothing(spark):
    lines = sample_lines(spark)
    state = os.path.join(tempfile.mkdtemp(prefix="quarry-upsert-"), "state")
    before = rows(upsert_batches(spark, lines, state))
    day = dt.date(2025, 3, 2)
    start = dt.datetime.combine(day, dt.time())
    again = lines.where((F.col("ingest_ts") >= start) & (F.col("ingest_ts") < start + dt.timedelta(days=1)))
    apply_batch(spark, state, day, again)
    assert rows(basket_table(spark, state)) == before


def test_batch_order_does_not_matter(spark):
    lines = sample_lines(spark)
    state = os.path.join(tempfile.mkdtemp(prefix="quarry-upsert-"), "state")
    days = sorted({r[0] for r in lines.select(F.to_date("ingest_ts")).distinct().collect()}, reverse=True)
    for day in days:
        start = dt.datetime.combine(day, dt.time())
        apply_batch(spark, state, day, lines.where(
            (F.col("ingest_ts") >= start) & (F.col("ingest_ts") < start + dt.timedelta(days=1))))
    assert rows(basket_table(spark, state)) == rows(one_build(lines))


def test_compaction_keeps_the_table_and_bounds_reads(spark):
    from quarry.streaming.incremental import stored_rows

    lines = sample_lines(spark)
    state = os.path.join(tempfile.mkdtemp(prefix="quarry-upsert-"), "state")
    days = sorted({r[0] for r in lines.select(F.to_date("ingest_ts")).distinct().collect()})
    for day in days:
        start = dt.datetime.combine(day, dt.time())
        apply_batch(spark, state, day, lines.where(
            (F.col("ingest_ts") >= start) & (F.col("ingest_ts") < start + dt.timedelta(days=1))))
    before = rows(basket_table(spark, state))
    version = compact(spark, state)
    assert version == len(days)
    assert rows(basket_table(spark, state)) == before == rows(one_build(lines))
    # Reads now start at the snapshot: one row per receipt, none from older versions.
    assert stored_rows(spark, state).count() == len(before)
    # Later batches still merge on top of the snapshot.
    apply_batch(spark, state, days[0], lines.where(F.col("receipt_id") < 5))
    assert rows(basket_table(spark, state)) == before
