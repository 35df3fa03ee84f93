"""Substitutes against a plain comparison of all item pairs."""

import math
from collections import Counter
from itertools import combinations

import numpy as np

from quarry.operators import substitutes as module
from quarry.operators.substitutes import substitutes


def plain_substitutes(baskets, k, min_together, min_shared):
    single = Counter(i for items in baskets for i in items)
    both = Counter(pair for items in baskets for pair in combinations(sorted(items), 2))
    lift = {pair: len(baskets) * n / (single[pair[0]] * single[pair[1]]) for pair, n in both.items()}
    friends = {i: {} for i in single}
    for (a, b), n in both.items():
        if n >= min_together and lift[a, b] > 1:
            friends[a][b] = friends[b][a] = math.log(lift[a, b])
    found = []
    for a in single:
        options = []
        for b in single:
            common, pair = friends[a].keys() & friends[b].keys(), (min(a, b), max(a, b))
            if a != b and len(common) >= min_shared and lift.get(pair, 0) < 1:
                size = math.sqrt(sum(w * w for w in friends[a].values()) * sum(w * w for w in friends[b].values()))
                options.append((-round(sum(friends[a][c] * friends[b][c] for c in common) / size, 9), b, both[pair]))
        found += [(a, rank, b, -s, n) for rank, (s, b, n) in enumerate(sorted(options)[:k], 1)]
    return sorted(found)


def as_table(spark, baskets):
    return spark.createDataFrame([(n, int(i)) for n, items in enumerate(baskets) for i in items], "basket long, item long")


def same(rows, expected):
    got = sorted(tuple(r) for r in rows)
    assert [r[:3] + r[4:] for r in got] == [r[:3] + r[4:] for r in expected]
    assert np.allclose([r[3] for r in got], [r[3] for r in expected], rtol=0, atol=2e-9)


def test_two_teas_are_substitutes(spark):
    # Items 1 and 2 are both bought with 11, 12 and 13, never together; 50 is bought alone.
    baskets = [[tea, 11, 12, 13] for tea in (1, 2) for _ in range(6)] + [[50]] * 20
    found = substitutes(as_table(spark, baskets), 5, 5, 3).collect()
    assert {(r.item, r.rank, r.substitute, r.similarity, r.together) for r in found} == {(1, 1, 2, 1.0, 0), (2, 1, 1, 1.0, 0)}


def test_many_blocks_and_a_very_common_item_equal_plain_search(spark, monkeypatch):
    rng = np.random.default_rng(8)
    baskets = []
    for _ in range(1500):
        theme = rng.integers(0, 6)
        items = set((theme * 8 + rng.integers(0, 12, rng.integers(1, 6))).tolist())
        baskets.append(sorted(items | ({999} if rng.random() < 0.5 else set())))
    expected = plain_substitutes(baskets, 5, 5, 3)
    assert len(expected) > 100
    same(substitutes(as_table(spark, baskets), 5, 5, 3).collect(), expected)
    monkeypatch.setattr(module, "BLOCK", 12)
    same(substitutes(as_table(spark, baskets), 5, 5, 3).collect(), expected)


def test_no_baskets(spark):
    assert substitutes(as_table(spark, [[1]]).where("item > 1"), 5, 5, 3).count() == 0
