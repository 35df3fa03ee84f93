"""Tests whether values of many groups are distributed differently in two samples."""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quarry.operators.ranking import global_positions, grouped_positions
from quarry.sources.storage import cut_lineage

# Distinct p-values whose running minimum one task computes.
BLOCK = 10_000


def kolmogorov_tail(z: np.ndarray) -> np.ndarray:
    """Upper tail of the Kolmogorov distribution, by whichever of its two series converges fast."""
    odd, k = np.arange(1, 40, 2)[:, None], np.arange(1, 20)[:, None]
    with np.errstate(divide="ignore", over="ignore", invalid="ignore"):
        small = 1 - math.sqrt(2 * math.pi) / z * np.exp(-(odd * math.pi / z) ** 2 / 8).sum(axis=0)
    large = 2 * ((-1.0) ** (k - 1) * np.exp(-2 * (k * z) ** 2)).sum(axis=0)
    tails = np.where(z == 0, 1.0, np.where(z < 1, small, large))
    return np.where(tails < 1e-300, 0.0, np.minimum(tails, 1.0))


def adjusted_p_values(df: DataFrame, p: str, name: str) -> DataFrame:
    """``df`` with p-values adjusted for the number of rows (false discovery rate, step-up).

    Distinct p-values are numbered over sorted ranges, and the running minimum from the
    largest down is taken within blocks and over the blocks' minima.
    """
    values = global_positions(df.groupBy(p).agg(F.count("*").alias("rows")), [F.col(p)], weight=F.col("rows"))
    values = cut_lineage(values.withColumn("total", F.lit(df.count())).select(
        p, (F.col(p) * F.col("total") / F.col("_end")).alias("raw"), F.floor(F.col("_start") / BLOCK).alias("block")))
    # One row per block.
    later = values.groupBy("block").agg(F.min("raw").alias("least")).withColumn("later", F.min("least").over(
        Window.partitionBy(F.lit(0)).orderBy(F.desc("block")).rowsBetween(Window.unboundedPreceding, -1))).drop("least")
    inside = F.min("raw").over(Window.partitionBy("block").orderBy(F.desc(p)))
    adjusted = values.withColumn("inside", inside).join(later, "block").select(p, F.least("inside", "later").alias(name))
    return df.join(adjusted, p)


def distribution_shift(df: DataFrame, key: str, value: str, second: Column) -> DataFrame:
    """Two-sample Kolmogorov-Smirnov test per group: rows where ``second`` is true against the others.

    Rows are counted per distinct value first. Running counts over sorted ranges then give both
    distribution functions at every value, so a group of any size is spread over many tasks.
    Columns: ``key``, ``n_a``, ``n_b``, ``mean_a``, ``mean_b``, ``statistic``, ``p_value``,
    ``adjusted_p``; groups need rows in both samples, and ``value`` must not be null.
    """
    rows = df.select(F.col(key).alias("key"), F.col(value).alias("value"), second.alias("second"))
    counts = cut_lineage(rows.groupBy("key", "value").agg(F.count_if(~F.col("second")).alias("a"), F.count_if("second").alias("b")))
    groups = counts.groupBy("key").agg(F.sum("a").alias("n_a"), F.sum("b").alias("n_b"), *[
        F.try_divide(F.sum(F.col("value") * F.col(c)), F.sum(c)).alias(f"mean_{c}") for c in ("a", "b")]).where("n_a > 0 and n_b > 0")
    upto = counts.join(groups.select("key"), "key")
    for c in ("a", "b"):
        upto = grouped_positions(upto, ["key"], [F.col("value")], F.col(c)).withColumn(f"share_{c}", F.col("_end") / F.col("_total")).drop("_start", "_end", "_total")
    gaps = upto.groupBy("key").agg(F.max(F.abs(F.col("share_a") - F.col("share_b"))).alias("statistic"))

    @F.pandas_udf("double")
    def tail(z: pd.Series) -> pd.Series:
        return pd.Series(kolmogorov_tail(z.to_numpy(float)))

    n_a, n_b = F.col("n_a"), F.col("n_b")
    z = F.col("statistic") * F.sqrt(n_a.cast("double") * n_b / (n_a + n_b))
    tested = cut_lineage(groups.join(gaps, "key").withColumn("p_value", tail(z)))
    return adjusted_p_values(tested, "p_value", "adjusted_p").select(
        "key", "n_a", "n_b", "mean_a", "mean_b", "statistic", "p_value", "adjusted_p")
