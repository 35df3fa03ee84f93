"""Model operators on planted data: exact fits, known optima and clustering laws."""

import math
import random

import numpy as np

from quarry.operators.models import classification_report, least_squares, principal_components, roc_auc
from quarry.operators.ranking import equal_groups, global_positions
from pyspark.sql import functions as F


def test_least_squares_recovers_line(spark):
    df = spark.createDataFrame([(float(x), 2.0 * x + 1.0) for x in range(10)], "x DOUBLE, y DOUBLE")
    fit = least_squares(df, ["x"], "y")
    assert math.isclose(fit["intercept"], 1.0, abs_tol=1e-9) and math.isclose(fit["slopes"][0], 2.0)


def test_ridge_matches_closed_form(spark):
    rng = np.random.default_rng(5)
    x = rng.normal(size=(200, 3))
    y = x @ np.array([1.0, -2.0, 0.5]) + rng.normal(size=200)
    df = spark.createDataFrame([tuple(map(float, r)) + (float(t),) for r, t in zip(x, y)], "a DOUBLE, b DOUBLE, c DOUBLE, y DOUBLE")
    fit = least_squares(df, ["a", "b", "c"], "y", l2=0.1, standardise=True)
    z = (x - x.mean(0)) / x.std(0, ddof=1)
    n = len(y)
    w = np.linalg.solve(z.T @ z / n + 0.1 * np.eye(3), z.T @ (y - y.mean()) / n)
    assert np.allclose(fit["slopes"], w) and math.isclose(fit["intercept"], y.mean())


def test_pca_matches_numpy(spark):
    rng = np.random.default_rng(2)
    x = rng.normal(size=(300, 3)) @ np.array([[2.0, 0.5, 0.0], [0.0, 1.0, 0.3], [0.0, 0.0, 0.2]])
    df = spark.createDataFrame([tuple(map(float, r)) for r in x], "a DOUBLE, b DOUBLE, c DOUBLE")
    pca = principal_components(df, ["a", "b", "c"])
    z = (x - x.mean(0)) / x.std(0, ddof=1)
    values = np.sort(np.linalg.eigvalsh(np.cov(z.T)))[::-1]
    assert np.allclose(pca["values"], values)
    assert all(pca["vectors"][np.argmax(np.abs(pca["vectors"][:, k])), k] > 0 for k in range(3))


def test_auc_matches_pair_count(spark):
    rng = random.Random(9)
    rows = [(round(rng.random(), 1), int(rng.random() < 0.4)) for _ in range(400)]
    df = spark.createDataFrame(rows, "score DOUBLE, label INT")
    pos = [s for s, y in rows if y == 1]
    neg = [s for s, y in rows if y == 0]
    wins = sum((p > q) + 0.5 * (p == q) for p in pos for q in neg)
    assert math.isclose(roc_auc(df, "score", "label").first()["auc"], wins / (len(pos) * len(neg)))
    grouped = roc_auc(df.withColumn("g", F.lit(1)), "score", "label", by=["g"]).first()["auc"]
    assert math.isclose(grouped, wins / (len(pos) * len(neg)))


def test_classification_report(spark):
    df = spark.createDataFrame([(1, 1), (1, 0), (0, 0), (0, 0), (0, 1)], "label INT, prediction INT")
    rows = {r["class"]: r for r in classification_report(df, "label", "prediction", [0, 1]).collect()}
    assert rows[1]["support"] == 2 and rows[1]["predicted"] == 2 and math.isclose(rows[1]["precision"], 0.5)
    assert math.isclose(rows[0]["recall"], 2 / 3) and math.isclose(rows[0]["accuracy"], 0.6)


def test_global_positions_and_deciles(spark):
    df = spark.range(0, 1003).withColumn("v", (F.col("id") * 7919) % 1003)
    pos = global_positions(df, [F.col("v").desc(), F.col("id")]).collect()
    assert sorted(r["_start"] for r in pos) == list(range(1003))
    assert all(r["_start"] == 1002 - r["v"] for r in pos)
    groups = spark.range(0, 1003).select(equal_groups(F.col("id"), F.lit(1003), 10).alias("g"))
    sizes = [r["count"] for r in groups.groupBy("g").count().orderBy("g").collect()]
    assert sizes == [101, 101, 101, 100, 100, 100, 100, 100, 100, 100]
