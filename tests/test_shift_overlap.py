"""Shifted distributions, neighbours by correlation and needless rules, against plain Python."""

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from quarry.operators.shift import distribution_shift, kolmogorov_tail
from quarry.plans import associations, market, mining, retail


def plain_tail(z):
    return min(1.0, 2 * sum((-1) ** (k - 1) * math.exp(-2 * k * k * z * z) for k in range(1, 2000))) if z > 0.04 else 1.0


def test_tail_of_the_kolmogorov_distribution():
    z = np.array([0.0, 0.05, 0.2, 0.5, 0.99, 1.0, 1.36, 3.0, 40.0])
    assert kolmogorov_tail(z) == pytest.approx([plain_tail(x) for x in z], rel=1e-9, abs=1e-300)


def test_shifts_equal_numpy_with_ties_and_a_large_group(spark):
    rng = np.random.default_rng(9)
    samples = {k: (rng.integers(0, 12, na), rng.integers(shift, 12 + shift, nb)) for k, (na, nb, shift) in
               enumerate([(6000, 5000, 1), (40, 30, 0), (1, 1, 0), (25, 60, 6), (10, 10, 20), (50, 70, 0)])}
    samples[6] = (np.array([3, 4]), np.array([3, 4]))
    rows = [(k, float(v), side == 1) for k, both in samples.items() for side, values in enumerate(both) for v in values]
    rows += [(90, 1.0, True), (91, 1.0, False)]  # one sample only
    found = {r.key: r for r in distribution_shift(spark.createDataFrame(rows, "k INT, v DOUBLE, late BOOLEAN"), "k", "v", F.col("late")).collect()}
    assert set(found) == set(samples)
    p = {}
    for k, (a, b) in samples.items():
        at = np.unique(np.concatenate([a, b]))
        gap = max(abs((a <= x).mean() - (b <= x).mean()) for x in at)
        p[k] = plain_tail(gap * math.sqrt(len(a) * len(b) / (len(a) + len(b))))
        r = found[k]
        assert (r.n_a, r.n_b) == (len(a), len(b)) and (r.mean_a, r.mean_b, r.statistic) == pytest.approx((a.mean(), b.mean(), gap))
        assert r.p_value == pytest.approx(p[k], rel=1e-6, abs=1e-300)
    for k, r in found.items():
        assert r.adjusted_p == pytest.approx(min(q * len(p) / sum(x <= q for x in p.values()) for q in p.values() if q >= p[k]), rel=1e-6, abs=1e-300)


def test_price_shifts_have_a_row_per_product_sold_in_both_years(spark, odd):
    lines = spark.read.parquet(f"{odd}/receipt_lines.parquet").dropDuplicates(["receipt_id", "line_no"]).where(
        "product_id is not null and unit_price is not null and not isnan(unit_price)").select("product_id", F.year("event_ts").alias("y")).toPandas()
    counts = lines.groupby(["product_id", "y"]).size().unstack(fill_value=0)
    expected = {i: (r[2025], r[2026]) for i, r in counts.iterrows() if r[2025] and r[2026]}
    assert {r.product_id: (r.n_a, r.n_b) for r in retail.price_distribution_shift(spark, odd).collect()} == expected


def test_neighbours_are_the_highest_correlations(spark, medium):
    pairs = [r for r in market.symbol_return_correlation(spark, medium).collect() if r.correlation is not None]
    found = {}
    for r in market.symbol_return_neighbours(spark, medium).collect():
        found.setdefault(r.symbol, []).append((r["rank"], r.neighbour, r.n))
    for symbol in {s for r in pairs for s in (r.a, r.b)}:
        others = sorted((-round(r.correlation, 9), r.b if r.a == symbol else r.a, r.n) for r in pairs if symbol in (r.a, r.b))[:10]
        assert sorted(found.pop(symbol)) == [(i + 1, other, n) for i, (_, other, n) in enumerate(others)]
    assert not found


def test_needless_rules_equal_brute_force(spark, small):
    rules = {(tuple(r.antecedent), tuple(r.consequent)): r.confidence for r in mining.brand_association_rules(spark, small).collect()}
    by_consequent = {}
    for (x, y), confidence in rules.items():
        by_consequent.setdefault(y, []).append((-confidence, len(x), x))
    expected = {}
    for (x, y), confidence in rules.items():
        simpler = [s for s in by_consequent[y] if s[1] < len(x) and -s[0] >= confidence and set(s[2]) < set(x)]
        if simpler:
            expected[x, y] = min(simpler)[2], -min(simpler)[0]
    found = associations.rule_set_overlap(spark, small).collect()
    assert {(tuple(r.antecedent), tuple(r.consequent)): (tuple(r.simpler_antecedent), r.simpler_confidence) for r in found} == expected and expected
