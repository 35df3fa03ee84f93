"""Batch-wise frequent itemsets: equal to one-shot mining whatever the batch split, and resumable."""

import datetime as dt
import os
import random
import tempfile

from pyspark.sql import functions as F

from helpers import assert_same_rows
from quarry.operators.baskets import build_baskets
from quarry.operators.itemsets import frequent_itemsets
from quarry.streaming.incremental_itemsets import applied_batches, itemsets_after, update_itemsets

SCHEMA = "basket BIGINT, item STRING, ts TIMESTAMP_NTZ"


def sample_pairs(spark):
    """Made-up baskets whose items arrive over several days; some baskets grow on later days."""
    rng = random.Random(3)
    base = dt.datetime(2025, 5, 1, 8)
    rows = []
    for basket in range(80):
        arrival = base + dt.timedelta(hours=rng.randint(0, 120))
        for item in rng.sample("abcdefg", rng.randint(1, 5)):
            late = dt.timedelta(hours=rng.choice([0, 0, 0, 26, 49]))
            rows.append((basket, item, arrival + late))
    rows += rows[:20]  # exact repeats
    return spark.createDataFrame(rows, SCHEMA)


def one_shot(pairs, min_support):
    baskets = build_baskets(pairs, "basket", "item")
    itemsets, _ = frequent_itemsets(baskets, min_support)
    return itemsets.select("items", "freq", "support")


def test_matches_one_shot_mining_and_resumes(spark):
    pairs = sample_pairs(spark)
    state = os.path.join(tempfile.mkdtemp(prefix="quarry-itemsets-"), "state")
    first = update_itemsets(spark, pairs, state, 0.1, max_batches=2)
    assert len(applied_batches(spark, state)) == 2
    early = pairs.where(F.to_date("ts") <= F.lit(first))
    assert_same_rows(itemsets_after(spark, state, first).collect(), one_shot(early, 0.1).collect(), rel=1e-12)
    last = update_itemsets(spark, pairs, state, 0.1)
    assert_same_rows(itemsets_after(spark, state, last).collect(), one_shot(pairs, 0.1).collect(), rel=1e-12)
    # Nothing is pending, so a rerun changes nothing.
    assert update_itemsets(spark, pairs, state, 0.1) == last


def test_every_batch_table_matches_mining_up_to_that_batch(spark):
    pairs = sample_pairs(spark)
    state = os.path.join(tempfile.mkdtemp(prefix="quarry-itemsets-"), "state")
    update_itemsets(spark, pairs, state, 0.2, row_budget=150)
    for day in sorted(applied_batches(spark, state)):
        upto = pairs.where(F.to_date("ts") <= F.lit(day))
        assert_same_rows(itemsets_after(spark, state, day).collect(), one_shot(upto, 0.2).collect(), rel=1e-12)


def test_unfinished_pass_is_not_applied(spark):
    pairs = sample_pairs(spark)
    state = os.path.join(tempfile.mkdtemp(prefix="quarry-itemsets-"), "state")
    update_itemsets(spark, pairs, state, 0.1, max_batches=3)
    done = applied_batches(spark, state)
    # A marker of a pass whose final marker was never written, as after a crash.
    os.makedirs(os.path.join(state, "applied"), exist_ok=True)
    open(os.path.join(state, "applied", "2030-01-01@99@100"), "w").close()
    assert applied_batches(spark, state) == done
    last = update_itemsets(spark, pairs, state, 0.1)
    assert_same_rows(itemsets_after(spark, state, last).collect(), one_shot(pairs, 0.1).collect(), rel=1e-12)


def test_basket_snapshots_keep_results(spark, monkeypatch):
    import quarry.streaming.incremental_itemsets as incremental

    monkeypatch.setattr(incremental, "COMPACT_AFTER_PASSES", 2)
    pairs = sample_pairs(spark)
    state = os.path.join(tempfile.mkdtemp(prefix="quarry-itemsets-"), "state")
    update_itemsets(spark, pairs, state, 0.1, max_batches=3, row_budget=80)
    assert os.listdir(os.path.join(state, "baskets-bases"))
    last = update_itemsets(spark, pairs, state, 0.1, row_budget=80)
    assert_same_rows(itemsets_after(spark, state, last).collect(), one_shot(pairs, 0.1).collect(), rel=1e-12)
