"""Itemset mining and rules on small baskets built here, against brute force."""

import itertools
import math
import random
from fractions import Fraction

from pyspark.sql import functions as F

from quarry.operators.baskets import build_baskets
from quarry.operators.itemsets import fpgrowth_itemsets, frequent_itemsets, frequent_pairs

LINES = [(1, "a"), (1, "b"), (1, "c"), (2, "a"), (2, "b"), (2, "c"), (2, "c"), (3, "a"), (3, "b"),
         (4, "a"), (4, "d"), (4, None), (5, "b"), (5, "d"), (None, "a")]


def baskets_of(spark, rows):
    df = spark.createDataFrame(rows, "basket BIGINT, item STRING")
    return build_baskets(df, "basket", "item").select("basket", "items")


def test_threshold_is_exact(spark):
    # 100 baskets; an item in exactly 7 of them sits on a 7% threshold (ceil(0.07 * 100) = 7).
    rows = [(i, "x") for i in range(7)] + [(i, "y") for i in range(100)]
    itemsets, totals = frequent_itemsets(baskets_of(spark, rows), 0.07)
    assert totals.first()["min_count"] == 7
    assert {tuple(r["items"]) for r in itemsets.collect()} == {("x",), ("y",), ("x", "y")}


def brute_force(baskets, min_count):
    counts = {}
    for b in baskets:
        for k in range(1, len(b) + 1):
            for sub in itertools.combinations(sorted(b), k):
                counts[sub] = counts.get(sub, 0) + 1
    return {k: v for k, v in counts.items() if v >= min_count}


def test_miners_agree_with_brute_force(spark):
    rng = random.Random(11)
    items = list("abcdefgh")
    raw = [(b, rng.choice(items)) for b in range(300) for _ in range(rng.randint(1, 6))]
    raw += raw[:40]  # repeated lines count once
    baskets = baskets_of(spark, raw).repartition(5)
    python_baskets = {}
    for b, i in raw:
        python_baskets.setdefault(b, set()).add(i)
    n = len(python_baskets)
    min_count = math.ceil(Fraction("0.03") * n)
    expected = brute_force(python_baskets.values(), min_count)
    apriori, _ = frequent_itemsets(baskets, 0.03)
    fp, _ = fpgrowth_itemsets(baskets, 0.03)
    for result in (apriori, fp):
        got = {tuple(r["items"]): r["freq"] for r in result.collect()}
        assert got == expected
    bounded, _ = frequent_itemsets(baskets, 0.03, max_length=2)
    assert {tuple(r["items"]) for r in bounded.collect()} == {k for k in expected if len(k) <= 2}


def test_grouped_mining_equals_separate_runs(spark):
    rows = [("s", 1, "a"), ("s", 1, "b"), ("s", 2, "a"), ("w", 3, "a"), ("w", 3, "b"), ("w", 4, "b"),
            ("w", 5, "a"), ("w", 5, "b")]
    df = spark.createDataFrame(rows, "g STRING, basket BIGINT, item STRING")
    baskets = build_baskets(df, "basket", "item", by=("g",))
    grouped, _ = frequent_itemsets(baskets, 0.5, by=("g",))
    for g in ("s", "w"):
        alone, _ = frequent_itemsets(baskets.where(F.col("g") == g).drop("g"), 0.5)
        assert sorted((tuple(r["items"]), r["freq"]) for r in grouped.where(F.col("g") == g).collect()) == \
            sorted((tuple(r["items"]), r["freq"]) for r in alone.collect())


def test_no_baskets_give_no_itemsets(spark):
    none = spark.createDataFrame([], "items ARRAY<STRING>")
    assert fpgrowth_itemsets(none, 0.1)[0].count() == 0 and frequent_itemsets(none, 0.1)[0].count() == 0


def test_frequent_pairs_are_the_itemsets_of_length_two(spark):
    rng = random.Random(5)
    rows = [(g, b, rng.choice("abcdefgh")) for g in "xy" for b in range(60) for _ in range(rng.randint(1, 5))]
    baskets = build_baskets(spark.createDataFrame(rows, "g STRING, basket BIGINT, item STRING"), "basket", "item", by=("g",))
    itemsets, _ = frequent_itemsets(baskets, 0.15, max_length=2, by=("g",))
    singles, pairs, totals = frequent_pairs(baskets, 0.15, by=("g",))
    found = {(r.g, (r["item"],)): r.freq for r in singles.collect()} | {(r.g, (r.a, r.b)): r.freq for r in pairs.collect()}
    assert found == {(r.g, tuple(r["items"])): r.freq for r in itemsets.collect()}
    assert {(r.g, r.n_baskets, r.min_count) for r in totals.collect()} == {("x", 60, 9), ("y", 60, 9)}
