"""The long-only mix of many series with the least variance."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.operators.sizing import broadcast_if_small
from quarry.sources.storage import cut_lineage

# The search ends when the variance is proven to be this close to the smallest one.
RELATIVE_GAP = 5e-4
ABSOLUTE_GAP = 5e-14
# Series that enter the small problem solved on its own at a time.
ENTRANTS = 150


def least_variance_weights(cov: np.ndarray, relative: float = RELATIVE_GAP / 10, absolute: float = ABSOLUTE_GAP / 10) -> np.ndarray:
    """Weights, at least 0 and with sum 1, whose variance is smallest for the covariances ``cov``.

    Weight moves from the series that adds most to the variance to the one that adds least,
    by the best amount each time, until what any further move could save is negligible.
    """
    weights = np.zeros(len(cov))
    weights[np.argmin(np.diag(cov))] = 1.0
    while True:
        slope = cov @ weights
        variance = weights @ slope
        to, source = np.argmin(slope), np.argmax(np.where(weights > 0, slope, -np.inf))
        if 2 * (variance - slope[to]) <= relative * variance + absolute:
            return weights / weights.sum()
        bend = cov[to, to] + cov[source, source] - 2 * cov[to, source]
        gain = slope[source] - slope[to]
        step = min(weights[source], gain / bend) if bend > 0 else weights[source]
        weights[to] += step
        weights[source] = weights[source] - step if step < weights[source] else 0.0


def _day_products(rows: pd.DataFrame, old: int) -> pd.DataFrame:
    """Sums of products over one day of every series from place ``old`` on with every series."""
    table = rows.pivot(index="at", columns="place", values="r").fillna(0.0)
    values, places = table.to_numpy(), table.columns.to_numpy()
    new = places >= old
    return pd.DataFrame({"a": np.repeat(places[new], len(places)), "b": np.tile(places, new.sum()), "s": (values.T @ values)[new].ravel()})


def _covariances(returns: DataFrame, means: dict[str, float], n: int, known: np.ndarray) -> np.ndarray:
    """Covariances of the series in ``means``, whose first ones have the covariances ``known``.

    Only products with the other series are summed up, and one row for each of these is fetched.
    """
    old = len(known)
    chosen = F.broadcast(returns.sparkSession.createDataFrame([(k, i) for i, k in enumerate(means)], "key string, place int"))
    daily = returns.join(chosen, "key").select("day", "at", "place", "r").groupBy("day").applyInPandas(
        lambda rows: _day_products(rows, old), "a int, b int, s double")
    sums = daily.groupBy("a", "b").agg(F.sum("s").alias("s")).groupBy("a").agg(F.collect_list(F.struct("b", "s")).alias("with"))
    mean = np.array(list(means.values()))
    cov = -np.outer(mean, mean)
    for row in sums.select("a", "with.b", "with.s").collect():
        cov[row.a, row.b] += np.array(row.s) / n
    cov[:old, :old] = known
    cov[:old, old:] = cov[old:, :old].T
    return (cov + cov.T) / 2


def mixed(returns: DataFrame, weights: DataFrame) -> DataFrame:
    """``at, mix``: the weighted sum of all series at each moment with a return."""
    return returns.join(weights, "key").groupBy("at").agg(F.sum(F.col("r") * F.col("weight")).alias("mix"))


def minimum_variance(returns: DataFrame, keys: DataFrame, n: int) -> DataFrame:
    """``key, weight``: the mix of the series ``keys`` with the least population variance.

    ``returns`` has at most one row ``key, day, at, r`` for a series and moment; a series
    without a row returns 0 then. ``n`` counts all moments. Series in ``keys`` may have no
    rows at all. The variance is at most 1.0005 times the smallest possible, plus 5e-14.

    Few series carry weight, however many there are. So a small set is solved exactly, and one
    pass over all returns then finds those outside it that would still lower the variance.
    They join the set, until a bound on the remaining gain shows that none is needed. Only the
    covariances of the set are ever held in one place.
    """
    returns = cut_lineage(returns.join(keys, "key", "left_semi").select("key", "day", "at", "r"))
    sums = keys.select("key").distinct().join(
        returns.groupBy("key").agg((F.sum("r") / n).alias("mean"), (F.sum(F.col("r") * F.col("r")) / n).alias("square")), "key", "left")
    sums = cut_lineage(sums.select("key", F.coalesce("mean", F.lit(0.0)).alias("mean"), F.coalesce("square", F.lit(0.0)).alias("square")))
    entrants = sums.orderBy(F.col("square") - F.col("mean") * F.col("mean"), "key").limit(ENTRANTS).collect()
    means: dict[str, float] = {}
    weights, cov = np.array([]), np.empty((0, 0))
    while entrants:
        means |= {row.key: row["mean"] for row in entrants}
        cov = _covariances(returns, means, n, cov)
        weights = least_variance_weights(cov)
        held = [(k, float(w)) for k, w in zip(means, weights) if w > 0]
        mix, _ = broadcast_if_small(cut_lineage(mixed(returns, F.broadcast(returns.sparkSession.createDataFrame(held, "key string, weight double")))))
        total = mix.agg(F.sum("mix").alias("s"), F.sum(F.col("mix") * F.col("mix")).alias("q")).first()
        mean = (total.s or 0.0) / n
        variance = (total.q or 0.0) / n - mean * mean
        slopes = returns.join(mix, "at").groupBy("key").agg((F.sum(F.col("r") * F.col("mix")) / n).alias("product"))
        slope = F.coalesce("product", F.lit(0.0)) - F.col("mean") * mean
        useful = sums.join(slopes, "key", "left").where(2 * (variance - slope) > RELATIVE_GAP * variance + ABSOLUTE_GAP)
        # Members of the set are at their best already, up to rounding.
        ranked = useful.orderBy(slope, "key").limit(ENTRANTS + len(means)).collect()
        entrants = [row for row in ranked if row.key not in means][:ENTRANTS]
    known = returns.sparkSession.createDataFrame([(k, float(w)) for k, w in zip(means, weights)], "key string, weight double")
    return sums.select("key").join(F.broadcast(known), "key", "left").select("key", F.coalesce("weight", F.lit(0.0)).alias("weight"))
