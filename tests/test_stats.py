"""Statistics operators on small inputs with known answers."""

import math
import random

import numpy as np

from quarry.operators.stats import (
    box_stats,
    chi_square,
    chi_square_upper_tail,
    correlation,
    describe,
    exact_percentiles,
    histogram,
)


def test_describe_with_null_and_nan(spark):
    df = spark.createDataFrame([(1, 1.0), (2, 2.0), (3, None), (4, float("nan")), (5, 6.0)], "id BIGINT, x DOUBLE")
    r = describe(df, ["x"]).first()
    assert (r["n"], r["missing"]) == (3, 2)
    assert math.isclose(r["mean"], 3.0) and math.isclose(r["stddev"] ** 2, 7.0)
    assert (r["min"], r["median"], r["max"]) == (1.0, 2.0, 6.0)


def test_percentiles_match_numpy(spark):
    rng = random.Random(3)
    values = [rng.choice([rng.random(), 0.5, 2.0]) for _ in range(501)]
    df = spark.createDataFrame([(v, i % 3) for i, v in enumerate(values)], "v DOUBLE, g INT")
    probs = [0.0, 0.25, 0.5, 0.9, 1.0]
    overall = exact_percentiles(df, "v", probs).first()
    for i, p in enumerate(probs):
        assert math.isclose(overall[f"q{i}"], float(np.percentile(values, p * 100)), rel_tol=1e-12)
    for r in exact_percentiles(df, "v", probs, by=["g"]).collect():
        group = [v for k, v in enumerate(values) if k % 3 == r["g"]]
        for i, p in enumerate(probs):
            assert math.isclose(r[f"q{i}"], float(np.percentile(group, p * 100)), rel_tol=1e-12)


def test_correlation_pairwise_and_constant(spark):
    df = spark.createDataFrame([(1.0, 2.0, 5.0), (2.0, 4.0, 5.0), (3.0, None, 5.0), (4.0, 8.0, 5.0)],
                               "a DOUBLE, b DOUBLE, c DOUBLE")
    rows = {(r["a"], r["b"]): r for r in correlation(df, ["a", "b", "c"]).collect()}
    assert rows[("a", "b")]["n"] == 3 and math.isclose(rows[("a", "b")]["correlation"], 1.0)
    assert math.isclose(rows[("a", "b")]["covariance"], float(np.cov([1, 2, 4], [2, 4, 8])[0, 1]))
    assert rows[("a", "c")]["correlation"] is None


def test_chi_square_with_empty_cell(spark):
    data = [("x", "p")] * 10 + [("x", "q")] * 5 + [("y", "p")] * 5 + [(None, "q")]
    r = chi_square(spark.createDataFrame(data, "a STRING, b STRING"), "a", "b").first()
    observed = np.array([[10, 5], [5, 0]])
    expected = observed.sum(1)[:, None] * observed.sum(0)[None, :] / observed.sum()
    stat = ((observed - expected) ** 2 / expected).sum()
    assert r["n"] == 20 and r["dof"] == 1 and math.isclose(r["statistic"], stat)
    assert math.isclose(r["p_value"], math.erfc(math.sqrt(stat / 2)), rel_tol=1e-9)


def test_chi_square_tail_known_values():
    assert math.isclose(chi_square_upper_tail(3.841458820694124, 1), 0.05, rel_tol=1e-9)
    assert math.isclose(chi_square_upper_tail(2 * 3.0, 2), math.exp(-3.0), rel_tol=1e-12)


def test_histogram_edges_and_empty_bins(spark):
    df = spark.createDataFrame([(0.0,), (1.0,), (2.0,), (3.0,), (4.0,)], "x DOUBLE")
    rows = histogram(df, "x", 2).orderBy("bin").collect()
    assert [r["count"] for r in rows] == [2, 3]
    rows = histogram(spark.createDataFrame([(0.0,), (10.0,)], "x DOUBLE"), "x", 5).orderBy("bin").collect()
    assert [r["count"] for r in rows] == [1, 0, 0, 0, 1] and rows[1]["density"] == 0.0


def test_box_stats(spark):
    values = [1.0, 2.0, 3.0, 4.0, 100.0]
    r = box_stats(spark.createDataFrame([("g", v) for v in values], "g STRING, x DOUBLE"), "x", ["g"]).first()
    assert (r["q1"], r["median"], r["q3"], r["iqr"]) == (2.0, 3.0, 4.0, 2.0)
    assert (r["low_whisker"], r["high_whisker"], r["outliers_low"], r["outliers_high"]) == (1.0, 4.0, 0, 1)


def test_percentiles_of_one_group_that_holds_almost_all_rows(spark):
    import numpy as np
    from quarry.operators.stats import exact_percentiles

    df = spark.range(20_000).selectExpr("case when id % 10 > 0 then 'hot' when id % 20 = 0 then 'rare' end as kind", "double(id * 7919 % 20011) as x")
    found = {r.kind: (r.n, r.q0, r.q1) for r in exact_percentiles(df, "x", [0.25, 0.9], by=["kind"]).collect()}
    values = df.toPandas().fillna({"kind": ""}).groupby("kind").x
    assert {k or "": v for k, v in found.items()} == {k: (len(x), *np.quantile(x, [0.25, 0.9])) for k, x in values}
