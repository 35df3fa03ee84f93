"""Table preparation: imputation, discretisation, pivots."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def pivot_summary(df: DataFrame, index: Sequence[str], column: str, values: Sequence[str],
                  measure: str, names: Sequence[str] | None = None, total_name: str | None = None) -> DataFrame:
    """Sum of ``measure`` per index with one column per listed ``column`` value, in one pass.

    A listed value with no rows gives null; values not listed count only in the total.
    """
    names = list(names or values)
    aggs = [F.sum(F.when(F.col(column) == v, F.col(measure))).alias(n) for v, n in zip(values, names)]
    if total_name:
        aggs.append(F.sum(measure).alias(total_name))
    return df.groupBy(*index).agg(*aggs)


def most_frequent(df: DataFrame, keys: Sequence[str], value: str, name: str | None = None) -> DataFrame:
    """Per key the most frequent non-null ``value``, ties to the smallest."""
    counts = df.where(F.col(value).isNotNull()).groupBy(*keys, value).agg(F.count("*").alias("_c"))
    return counts.groupBy(*keys).agg(
        F.min_by(F.col(value), F.struct(-F.col("_c"), F.col(value))).alias(name or value))


def quantile_bins(value: Column, cuts: Sequence[float]) -> Column:
    """1-based bin: 1 below the first cut, 2 below the second, ... ``len(cuts) + 1`` otherwise."""
    expr = F.lit(len(cuts) + 1)
    for i, c in reversed(list(enumerate(cuts))):
        expr = F.when(value < F.lit(c), F.lit(i + 1)).otherwise(expr)
    return F.when(value.isNotNull(), expr.cast("int"))


def width_bins(value: Column, low: float, high: float, bins: int) -> Column:
    """1-based equal-width bin of [low, high], the last closed at ``high``; all 1 when low = high."""
    if low == high:
        return F.when(value.isNotNull(), F.lit(1))
    width = (high - low) / bins
    k0 = F.least(F.greatest(F.floor((value - F.lit(low)) / F.lit(width)) + 1, F.lit(1)), F.lit(bins))
    lo_edge = F.lit(low) + (k0 - 1) * F.lit(width)
    hi_edge = F.lit(low) + k0 * F.lit(width)
    k = F.when(value < lo_edge, k0 - 1).when((value >= hi_edge) & (k0 < bins), k0 + 1).otherwise(k0)
    return F.when(value.isNotNull(), k.cast("int"))

