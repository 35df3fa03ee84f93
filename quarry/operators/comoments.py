"""Pearson correlation between every pair of series over the observations both have.

Series (keys) are hashed into blocks of at most ``block_size`` keys, and observations
into chunks (a trading day, say). One Arrow-batched pandas task per (block pair, chunk)
lays both blocks out as dense observation x key matrices with presence masks and gets,
for every key pair at once, the six pairwise-complete sums (count, sums, sums of squares,
sum of products) from a handful of matrix products. Spark then adds those sums per pair
over chunks with a partial aggregation. No task ever holds more than two blocks of one
chunk, and rows are emitted per pair and chunk, never per pair and observation.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SUMS_SCHEMA = "a STRING, b STRING, n BIGINT, sx DOUBLE, sy DOUBLE, sxx DOUBLE, syy DOUBLE, sxy DOUBLE"
# Variances below this share of the sum of squares are rounding noise of a constant series.
CONSTANT_TOLERANCE = 1e-12


def _dense(part: pd.DataFrame, rows: pd.Index) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Keys, values (0 where missing) and presence mask as observation x key matrices."""
    table = part.pivot_table(index="obs", columns="key", values="x", aggfunc="first").reindex(rows)
    mask = table.notna().to_numpy(dtype=np.float64)
    values = table.fillna(0.0).to_numpy(dtype=np.float64)
    return table.columns.to_numpy(), values, mask


def _block_pair_sums(pdf: pd.DataFrame) -> pd.DataFrame:
    """The six sums for every key pair (a < b) of one block pair and chunk."""
    same = pdf["ba"].iloc[0] == pdf["bb"].iloc[0]
    left = pdf[pdf["side"] == 0]
    right = left if same else pdf[pdf["side"] == 1]
    rows = pd.Index(sorted(set(left["obs"]) | set(right["obs"])))
    ka, xa, ma = _dense(left, rows)
    kb, xb, mb = _dense(right, rows)
    n = ma.T @ mb
    sx, sy = xa.T @ mb, ma.T @ xb
    sxx, syy = (xa * xa).T @ mb, ma.T @ (xb * xb)
    sxy = xa.T @ xb
    ia, ib = np.nonzero(n > 0)
    keep = ka[ia] < kb[ib]
    if not same:
        keep = keep | (ka[ia] > kb[ib])
    ia, ib = ia[keep], ib[keep]
    a, b = ka[ia], kb[ib]
    flip = a > b
    out = pd.DataFrame({
        "a": np.where(flip, b, a), "b": np.where(flip, a, b), "n": n[ia, ib].astype(np.int64),
        "sx": np.where(flip, sy[ia, ib], sx[ia, ib]), "sy": np.where(flip, sx[ia, ib], sy[ia, ib]),
        "sxx": np.where(flip, syy[ia, ib], sxx[ia, ib]), "syy": np.where(flip, sxx[ia, ib], syy[ia, ib]),
        "sxy": sxy[ia, ib],
    })
    return out


def pairwise_correlation(df: DataFrame, key: str, obs: str, value: str, chunk: str,
                         min_common: int = 2, block_size: int = 512) -> DataFrame:
    """``a, b, n, correlation`` for every key pair with at least ``min_common`` shared observations.

    ``df`` holds at most one row per (key, obs) with a non-null ``value``; ``chunk`` is a
    coarser column of ``obs`` that bounds the rows of one task. Pairs are ordered
    ``a < b``; correlation is null when either series is constant over the shared rows.
    """
    data = df.select(F.col(key).cast("string").alias("key"), F.col(obs).alias("obs"),
                     F.col(value).cast("double").alias("x"), F.col(chunk).alias("chunk")).where(F.col("x").isNotNull())
    keys = data.agg(F.approx_count_distinct("key").alias("k")).first()["k"] or 0
    blocks = max(1, math.ceil(keys * 1.25 / block_size))
    data = data.withColumn("blk", F.pmod(F.xxhash64("key"), F.lit(blocks)).cast("int"))
    # Each row joins the block pairs holding its block: as the left side of (blk, c >= blk)
    # and the right side of (c, blk) for c < blk.
    partners = F.sequence(F.lit(0), F.lit(blocks - 1))
    placed = data.select("key", "obs", "x", "chunk", "blk", F.explode(partners).alias("other")).select(
        "key", "obs", "x", "chunk",
        F.least("blk", "other").alias("ba"), F.greatest("blk", "other").alias("bb"),
        F.when(F.col("blk") <= F.col("other"), F.lit(0)).otherwise(F.lit(1)).alias("side"),
    )
    sums = placed.groupBy("ba", "bb", "chunk").applyInPandas(_block_pair_sums, SUMS_SCHEMA)
    total = sums.groupBy("a", "b").agg(*[F.sum(c).alias(c) for c in ["n", "sx", "sy", "sxx", "syy", "sxy"]])
    n = F.col("n").cast("double")
    var_a = F.col("sxx") - F.col("sx") * F.col("sx") / n
    var_b = F.col("syy") - F.col("sy") * F.col("sy") / n
    cov = F.col("sxy") - F.col("sx") * F.col("sy") / n
    varying = ((var_a > F.lit(CONSTANT_TOLERANCE) * F.col("sxx")) & (var_b > F.lit(CONSTANT_TOLERANCE) * F.col("syy")))
    return total.where(F.col("n") >= min_common).select(
        "a", "b", F.col("n").cast("long").alias("n"),
        F.when(varying, cov / F.sqrt(var_a * var_b)).alias("correlation"),
    )
