"""Closed itemsets, rule significance and cohort retention against plain Python."""

import math
from collections import defaultdict

import pytest

from quarry.operators.itemsets import frequent_itemsets
from quarry.plans.mining import brand_baskets, category_baskets, category_rule_significance, closed_brand_itemsets
from quarry.plans.retail import purchase_cohort_retention


@pytest.mark.parametrize("folder", ["small", "odd"])
def test_retention_of_every_cohort(spark, folder, request):
    root = request.getfixturevalue(folder)
    months = defaultdict(set)
    for r in spark.read.parquet(f"{root}/receipts.parquet").where("shopper_id is not null").select("shopper_id", "opened_at").collect():
        months[r.shopper_id].add(r.opened_at.year * 12 + r.opened_at.month - 1)
    last, expected = max(map(max, months.values())), {}
    for cohort in {min(m) for m in months.values()}:
        members = [m for m in months.values() if min(m) == cohort]
        for month in range(cohort, last + 1):
            expected[cohort, month - cohort] = len(members), sum(month in m for m in members)
    found = {(r.cohort.year * 12 + r.cohort.month - 1, r.months_since): (r.shoppers, r.active)
             for r in purchase_cohort_retention(spark, root).collect()}
    assert found == expected


def test_closed_itemsets_keep_every_count(spark, small):
    closed = [(set(r["items"]), r.freq) for r in closed_brand_itemsets(spark, small).collect()]
    every = [(set(r["items"]), r.freq) for r in frequent_itemsets(brand_baskets(spark, small), 0.001)[0].collect()][:3000]
    assert all(max(n for c, n in closed if items <= c) == freq for items, freq in every)
    assert not any(a < b and n == m for a, n in closed[:500] for b, m in closed)


def test_significance_follows_from_the_four_cells(spark, small):
    baskets = [set(r["items"]) for r in category_baskets(spark, small).collect()]
    rows = category_rule_significance(spark, small).collect()
    assert rows
    for r in rows:
        statistic = 0.0
        for x in (True, False):
            for y in (True, False):
                seen = sum((r.antecedent in b) == x and (r.consequent in b) == y for b in baskets)
                expected = sum((r.antecedent in b) == x for b in baskets) * sum((r.consequent in b) == y for b in baskets) / len(baskets)
                statistic += (seen - expected) ** 2 / expected
        assert r.statistic == pytest.approx(statistic, rel=1e-9, abs=1e-9)
        assert r.p_value == pytest.approx(math.erfc(math.sqrt(r.statistic / 2)), rel=1e-9)
