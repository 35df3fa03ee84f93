"""Whitening of embeddings: exact sums and unit covariance."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from quarry.llm.whitening import OFFSET, STEPS, cross_products, whitened_components

VECTOR = "vec_id long, embedding array<float>, component string, i int"


@pytest.mark.parametrize("spread", [1, 900, 2**40])
def test_bit_slices_give_exact_products(spread):
    x = np.random.default_rng(spread).integers(-spread, spread, (333, 5)) + 100_000
    assert (cross_products(x) == x.astype(object).T @ x.astype(object)).all()


def whitened(spark, rows):
    table = spark.createDataFrame([(i, v, "clash", 0) for i, v in rows], VECTOR).repartition(3)
    return whitened_components(table, F.col("embedding"), F.col("vec_id")).toPandas()


def test_whitened_vectors_match_numpy(spark):
    rng = np.random.default_rng(8)
    vectors = (rng.normal(size=(400, 12)) @ rng.normal(size=(12, 12)) / 5).astype(np.float32)
    odd = [(900, None), (901, []), (902, [float("nan")] * 12), (903, [None] * 12), (904, [float("inf")] * 12), (905, [0.5]), (906, [3e38] * 12)]
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)]
    found = whitened(spark, [*rows, *odd, rows[0], (None, rows[1][1])])
    x = np.floor(np.concatenate([vectors, vectors[:2]]).astype(float) * STEPS).astype(np.int64) + OFFSET
    n, sums = len(x), x.sum(axis=0)
    deviations = {i: int(((n * x[i] - sums) ** 2).sum()) for i in range(400)}
    assert len(found) == 8 * n and (found.n == n).all() and set(found.component) == set(range(1, 9))
    known = found.dropna(subset=["id"])
    assert all(int(d) == deviations[int(i)] for i, d in zip(known.id, known.deviation))
    values, vectors_of = np.linalg.eigh(np.cov(x.T, bias=True))
    for k, part in known.drop_duplicates(["id", "component"]).groupby("component"):
        part = part.sort_values("id")
        expected = (x[:400] - sums / n) @ vectors_of[:, -k] / np.sqrt(values[-k])
        assert np.allclose(part.whitened, expected, atol=1e-8) or np.allclose(part.whitened, -expected, atol=1e-8)
        assert np.allclose(part.explained, values[-k] / values.sum())
    assert found.identity_error.nunique() == 1 and found.identity_error[0] < 1e-9


def test_nothing_varies(spark):
    assert len(whitened(spark, [])) == 0
    assert len(whitened(spark, [(1, [1.0, 2.0]), (2, [1.0, 2.0])])) == 0
    assert len(whitened(spark, [(1, [1.0, 2.0]), (2, [1.0, 5.0])])) == 2
