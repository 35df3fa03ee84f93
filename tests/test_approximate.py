"""Approximate jobs against exact brute force on the medium tables."""

import math

from pyspark.sql import functions as F

from quarry.functions.columns import as_lower_key, seeded_unit
from quarry.plans import approximate
from quarry.plans.common import attribute_pairs
from quarry.sources.tables import read_table


def test_top_products_are_the_exact_heaviest(spark, medium):
    got = approximate.approx_top_products(spark, medium).orderBy("rank").collect()
    exact = (read_table(spark, medium, "receipt_lines").where(F.col("product_id").isNotNull())
             .groupBy("product_id").count())
    counts = {r["product_id"]: r["count"] for r in exact.collect()}
    assert len(got) == 20
    # Fewer distinct products than tracked slots: the sketch counts exactly.
    assert all(counts[r["product_id"]] == r["count_est"] for r in got)
    ordered = sorted(counts.items(), key=lambda kv: (-kv[1], kv[0]))[:20]
    assert [p for p, _ in ordered] == [r["product_id"] for r in got]


def test_distinct_shoppers_within_sketch_error(spark, medium):
    got = {r["product_id"]: r["shoppers_est"] for r in approximate.approx_distinct_shoppers(spark, medium).collect()}
    lines = read_table(spark, medium, "receipt_lines").where(F.col("product_id").isNotNull())
    known = read_table(spark, medium, "receipts").where(F.col("shopper_id").isNotNull())
    exact = (lines.join(known, "receipt_id").groupBy("product_id")
             .agg(F.countDistinct("shopper_id").alias("n")).collect())
    assert len(got) == len(exact)
    for r in exact:
        if r["n"] < approximate.EXACT_BELOW:
            assert got[r["product_id"]] == r["n"]
        else:
            assert abs(got[r["product_id"]] - r["n"]) <= 5 * approximate.DISTINCT_RSD * r["n"] + 1


def test_price_quantiles_within_rank_error(spark, medium):
    got = approximate.approx_price_quantiles(spark, medium).collect()
    prices = (read_table(spark, medium, "receipt_lines").where(F.col("unit_price").isNotNull())
              .join(read_table(spark, medium, "products").select(
                  "product_id", as_lower_key("category").alias("category")), "product_id", "left")
              .select(F.coalesce("category", F.lit("unknown")).alias("category"), "unit_price"))
    by_cat = {}
    for r in prices.collect():
        by_cat.setdefault(r["category"], []).append(r["unit_price"])
    for r in got:
        values = sorted(by_cat[r["category"]])
        n = len(values)
        assert r["n"] == n
        slack = math.ceil(n / approximate.QUANTILE_ACCURACY) + 1
        for name, p in [("q25", 0.25), ("q50", 0.5), ("q75", 0.75), ("q90", 0.9)]:
            target = max(0, math.ceil(p * n) - 1)
            lo, hi = values[max(0, target - slack)], values[min(n - 1, target + slack)]
            assert lo <= r[name] <= hi


def test_sampled_pair_support_is_exact_on_its_sample(spark, medium):
    got = {(r["a"], r["b"]): (r["support_est"], r["n_sampled"])
           for r in approximate.sampled_pair_support(spark, medium).collect()}
    pairs = attribute_pairs(spark, medium, "category")
    sampled = pairs.where(seeded_unit(approximate.SAMPLE_SEED, F.col("receipt_id")) < approximate.SAMPLE_FRACTION)
    baskets = {}
    for r in sampled.collect():
        baskets.setdefault(r["receipt_id"], set()).add(r["item"])
    n = len(baskets)
    counts = {}
    for items in baskets.values():
        ordered = sorted(items)
        for i, a in enumerate(ordered):
            for b in ordered[i + 1:]:
                counts[(a, b)] = counts.get((a, b), 0) + 1
    assert set(got) == set(counts)
    for key, c in counts.items():
        assert math.isclose(got[key][0], c / n, rel_tol=1e-12) and got[key][1] == n
