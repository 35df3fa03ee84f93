"""Blocked pairwise correlation equals a brute-force pair join, on made-up series with gaps."""

import math
import random

import pytest
from pyspark.sql import functions as F

from helpers import assert_same_rows
from quarry.operators.comoments import pairwise_correlation
from quarry.operators.stats import pearson


def brute_force(df, min_common):
    a = df.select(F.col("key").alias("a"), "obs", F.col("x").alias("xa"))
    b = df.select(F.col("key").alias("b"), "obs", F.col("x").alias("xb"))
    pairs = a.join(b, "obs").where(F.col("a") < F.col("b"))
    per = pairs.groupBy("a", "b").agg(F.count("*").alias("n"), pearson(F.col("xa"), F.col("xb")).alias("r"),
                                      F.var_samp("xa").alias("va"), F.var_samp("xb").alias("vb"))
    return per.where(F.col("n") >= min_common).select(
        "a", "b", F.col("n").cast("long").alias("n"),
        F.when((F.col("va") > 0) & (F.col("vb") > 0), F.col("r")).alias("correlation"))


def made_up_series(spark):
    """Made-up series over 3 chunks with gaps, a constant series and one that trades once."""
    rng = random.Random(5)
    rows = []
    for key in ["AB", "Ab", "b", "C", "dd", "EE", "f", "ZZ"]:
        for obs in range(90):
            if rng.random() < 0.25:
                continue
            x = 0.5 if key == "C" else rng.gauss(0, 1) + (0.8 * math.sin(obs) if key in ("AB", "b") else 0)
            rows.append((key, obs, x, obs // 30))
    rows.append(("lonely", 3, 1.0, 0))
    return spark.createDataFrame(rows, "key STRING, obs INT, x DOUBLE, chunk INT")


@pytest.mark.parametrize("block_size", [512, 3])
def test_blocked_correlation_matches_pair_join(spark, block_size):
    df = made_up_series(spark)
    got = pairwise_correlation(df, "key", "obs", "x", "chunk", min_common=10, block_size=block_size)
    assert_same_rows(got.collect(), brute_force(df, 10).collect(), rel=1e-9)
