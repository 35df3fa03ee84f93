"""Sequences, rules by store format, rule reach and recommendations on made-up rows and small tables."""

import datetime as dt
import math
import random

import pytest
from pyspark.sql import functions as F

from helpers import assert_same_rows
from quarry.operators.asof import join_as_of
from quarry.operators.sequences import followed_pairs
from quarry.plans import associations, mining, recommending

START = dt.datetime(2026, 1, 1)


def test_sequences_equal_brute_force(spark):
    rng = random.Random(4)
    # Few distinct hours, so that many events of a shopper are simultaneous.
    events = [(s, rng.choice("abcdef"), START + dt.timedelta(hours=rng.randrange(4))) for s in range(60) for _ in range(rng.randrange(9))]
    table = spark.createDataFrame(events, "who INT, item STRING, at TIMESTAMP_NTZ")
    shown = {}
    for who, a, at in events:
        for other, b, later in events:
            if who == other and later > at:
                shown.setdefault((a, b), set()).add(who)
    shoppers = {e[0] for e in events}
    expected = {(a, b, len(w), len({e[0] for e in events if e[1] == a}), len(shoppers))
                for (a, b), w in shown.items() if len(w) >= math.ceil(0.2 * len(shoppers))}
    assert {tuple(r) for r in followed_pairs(table, "who", "item", "at", 0.2).collect()} == expected and any(a == b for a, b, *_ in expected)
    assert followed_pairs(table.limit(0), "who", "item", "at", 0.2).count() == 0


def test_the_version_valid_at_a_time(spark):
    def day(n):
        return START + dt.timedelta(days=n)

    versions = spark.createDataFrame([("S1", 5, day(0), "old"), ("S1", 7, day(10), "new"), ("S1", 6, day(10), "tied"), ("S2", 1, day(3), "only")],
                                     "store STRING, id INT, since TIMESTAMP_NTZ, format STRING")
    visits = spark.createDataFrame([(1, "S1", day(-1)), (2, "S1", day(0)), (3, "S1", day(9)), (4, "S1", day(10)), (5, "S1", day(99)),
                                    (6, "S2", day(2)), (7, "S2", day(4)), (8, "S3", day(4)), (9, None, day(4))], "visit INT, store STRING, at TIMESTAMP_NTZ")
    found = join_as_of(visits, versions, "store", "at", "since", "id")
    assert {r.visit: r.format for r in found.collect()} == {2: "old", 3: "old", 4: "tied", 5: "tied", 7: "only"}


def test_format_gaps_equal_a_count_over_baskets(spark, odd):
    baskets = {r.receipt_id: set(r["items"]) for r in mining.category_baskets(spark, odd).collect()}
    stores = [(r.store_code.strip().upper(), r.valid_from, -r.store_id, r.format) for r in spark.read.parquet(f"{odd}/stores.parquet").collect()]
    groups = {}
    for r in spark.read.parquet(f"{odd}/receipts.parquet").collect():
        versions = [s for s in stores if s[0] == r.store_code.strip().upper() and s[1] <= r.opened_at]
        kind = max(versions)[3] if versions else None
        if kind is not None and r.receipt_id in baskets:
            groups.setdefault(kind.strip().lower(), []).append(baskets[r.receipt_id])
    expected = []
    for rule in mining.category_pair_rules(spark, odd).collect():
        held = {k: [rule.consequent in b for b in g if rule.antecedent in b] for k, g in groups.items()}
        for kind, own in held.items():
            rest = [h for k, other in held.items() if k != kind for h in other]
            if own:
                a, b, c, d = sum(own), len(own) - sum(own), sum(rest), len(rest) - sum(rest)
                margins = (a + b) * (c + d) * (a + c) * (b + d)
                p = math.erfc(math.sqrt((a + b + c + d) * (a * d - b * c) ** 2 / margins / 2)) if margins else None
                expected.append((kind, rule.antecedent, rule.consequent, len(own), a / len(own), c / len(rest) if rest else None, p))
    assert len(groups) > 2 and expected
    assert_same_rows(associations.store_format_rule_gaps(spark, odd).collect(), expected)


def test_rule_reach_agrees_with_the_recommendations(spark, odd):
    found = {r.channel: r for r in associations.basket_rule_coverage(spark, odd).collect()}
    receipts = spark.read.parquet(f"{odd}/receipts.parquet").select("receipt_id", F.lower(F.trim("channel")).alias("channel"))
    suggested = mining.recommend_products(spark, odd).select("receipt_id").distinct().join(receipts, "receipt_id").groupBy("channel").count()
    assert {r["channel"]: r["count"] for r in suggested.collect()} == {c: r.suggested for c, r in found.items() if r.suggested}
    rules = [(set(r.antecedent)) for r in mining.product_association_rules(spark, odd).collect()]
    fired = {r.receipt_id for r in mining.build_baskets(spark, odd).collect() if any(a <= set(r["items"]) for a in rules)}
    for channel, r in found.items():
        ids = [x.receipt_id for x in receipts.where(F.col("channel") == channel).collect()]
        assert (r.receipts, r.fired) == (len(ids), sum(i in fired for i in ids))
        assert r.coverage == r.fired / r.receipts and r.reach == r.suggested / r.receipts


def planted_taste(spark, shoppers=900):
    """Shoppers who follow product 1 by 101, 2 by 102 and 3 by 103, among products everybody buys."""
    rng, rows = random.Random(6), []
    for s in range(shoppers):
        kind = s % 3 + 1
        for visit, own in enumerate((kind, 100 + kind)):
            rows += [(s, s * 10 + visit, START + dt.timedelta(days=visit), p) for p in {own, *rng.sample(range(10, 30), 3)}]
        if s % 2:  # the third visit makes the second one training data
            rows.append((s, s * 10 + 2, START + dt.timedelta(days=9), 10))
    return spark.createDataFrame(rows, "shopper_id LONG, receipt_id LONG, opened_at TIMESTAMP_NTZ, product_id LONG")


def test_taste_is_learnt_from_sequences(spark):
    training, latest = recommending.hold_out_latest(planted_taste(spark))
    found = recommending.recommend_new(training, latest, recommending.learn_followers(training)).toPandas()
    wanted = latest.where("product_id > 100").toPandas().merge(found, on=["shopper_id", "product_id"])
    assert len(wanted) == 450 and (wanted["rank"] == 1).all()


def test_recommendations_are_new_ranked_and_ignore_held_out_products(spark, small):
    found = recommending.shopper_recommendations(spark, small).toPandas().sort_values(["shopper_id", "rank"])
    purchases = associations.shopper_purchases(spark, small)
    training, latest = recommending.hold_out_latest(purchases)
    owned = set(map(tuple, training.select("shopper_id", "product_id").collect()))
    held = set(map(tuple, latest.collect()))
    known, own = len({p for _, p in owned}), {}
    for s, _ in owned:
        own[s] = own.get(s, 0) + 1
    assert found.groupby("shopper_id").size().to_dict() == {s: min(10, known - own[s]) for s in {s for s, _ in held}}
    pairs = list(zip(found.shopper_id, found.product_id))
    assert len(set(pairs)) == len(pairs) and not owned & set(pairs) and set(found.product_id) <= {p for _, p in owned}
    assert found.hit.tolist() == [p in held for p in pairs]
    assert found.groupby("shopper_id").score.apply(lambda s: s.is_monotonic_decreasing).all()


def test_few_products_and_no_purchases(spark):
    one = spark.createDataFrame([(1, i, START + dt.timedelta(days=i), i) for i in range(3)], "shopper_id LONG, receipt_id LONG, opened_at TIMESTAMP_NTZ, product_id LONG")
    for table in (one, one.limit(0)):
        training, latest = recommending.hold_out_latest(table)
        assert recommending.recommend_new(training, latest, recommending.learn_followers(training)).count() == 0


@pytest.mark.parametrize("tied", [(1, 2), (2, 1)])
def test_the_larger_receipt_of_a_tie_is_held_out(spark, tied):
    rows = [(1, r, START, r * 10) for r in tied]
    _, latest = recommending.hold_out_latest(spark.createDataFrame(rows, "shopper_id LONG, receipt_id LONG, opened_at TIMESTAMP_NTZ, product_id LONG"))
    assert [r.product_id for r in latest.collect()] == [20]
