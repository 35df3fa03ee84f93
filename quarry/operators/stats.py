"""Descriptive statistics with exact quantiles, correlation, chi-square, histograms, box plots."""

from __future__ import annotations

import math
from collections.abc import Sequence

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quarry.functions.columns import nan_to_null
from quarry.operators.ranking import global_positions, grouped_positions
from quarry.operators.sizing import broadcast_if_small
from quarry.sources.storage import cut_lineage


def pearson(x: Column, y: Column) -> Column:
    """Pearson correlation aggregate over rows where both are present; null when undefined."""
    both = x.isNotNull() & y.isNotNull()
    xb, yb = F.when(both, x), F.when(both, y)
    denominator = F.sqrt(F.var_pop(xb) * F.var_pop(yb))
    return F.when(denominator > 0, F.try_divide(F.covar_pop(xb, yb), denominator))


def chi_square_tail(statistic: str | Column) -> Column:
    """Upper tail of the chi-square distribution with one degree of freedom; null stays null.

    There is no built-in expression for it, so this is for results, not for large inputs.
    """
    @F.pandas_udf("double")
    def tail(values: pd.Series) -> pd.Series:
        tails = values.map(lambda v: math.erfc(math.sqrt(v / 2)) if v == v else None).astype(float)
        return tails.mask(tails < 1e-300, 0.0)

    return tail(statistic)


def _quantile_columns(probs: Sequence[float]) -> list[str]:
    return [f"q{i}" for i in range(len(probs))]


def exact_percentiles(df: DataFrame, value: str, probs: Sequence[float], by: Sequence[str] = (),
                      weight: str | None = None) -> DataFrame:
    """Exact percentiles with linear interpolation between the two nearest ranks.

    Returns ``by..., n, q0, q1, ...`` (one ``q`` per probability). Values are first counted
    per distinct value (a partial aggregation), then cumulative counts locate each rank:
    no task ever buffers a whole group's values: they are range-partitioned, groups or not.
    With ``weight``, a row stands for that many equal values.
    """
    by = list(by)
    copies = F.col(weight) if weight else F.lit(1).cast("long")
    counts = (df.where(F.col(value).isNotNull()).select(*by, F.col(value).cast("double").alias("v"), copies.alias("c"))
              .groupBy(*by, "v").agg(F.sum("c").alias("c")))
    if by:
        ranked = grouped_positions(counts, by, [F.col("v")], weight=F.col("c")).withColumnRenamed("_total", "n")
    else:
        ranked = global_positions(counts, [F.col("v")], weight=F.col("c"))
        total = ranked.agg(F.sum("c")).first()[0] or 0
        ranked = ranked.withColumn("n", F.lit(total).cast("long"))
    aggs = [F.max("n").alias("n")]
    names = _quantile_columns(probs)

    def value_at(rank: Column) -> Column:
        return F.max(F.when((F.col("_start") <= rank) & (rank < F.col("_end")), F.col("v")))

    for name, p in zip(names, probs):
        h = (F.col("n") - 1) * F.lit(float(p))
        lo, hi = F.floor(h), F.ceil(h)
        aggs += [value_at(lo).alias(f"{name}_lo"), value_at(hi).alias(f"{name}_hi"),
                 F.max(h - lo).alias(f"{name}_f")]
    grouped = ranked.groupBy(*by).agg(*aggs) if by else ranked.agg(*aggs)
    return grouped.select(
        *by, F.col("n").cast("long").alias("n"),
        *[(F.col(f"{q}_lo") + F.col(f"{q}_f") * (F.col(f"{q}_hi") - F.col(f"{q}_lo"))).alias(q) for q in names],
    )


def describe(df: DataFrame, columns: Sequence[str], by: Sequence[str] = ()) -> DataFrame:
    """Per group and column: n, missing (null or NaN), mean, stddev (n - 1), min, q1, median, q3, max."""
    by = list(by)
    long = df.select(*by, *[nan_to_null(F.col(c).cast("double")).alias(c) for c in columns]).unpivot(
        by, list(columns), "column", "value")
    basic = long.groupBy(*by, "column").agg(
        F.count("value").alias("n"),
        F.sum(F.when(F.col("value").isNull(), 1).otherwise(0)).cast("long").alias("missing"),
        F.avg("value").alias("mean"),
        F.stddev_samp("value").alias("stddev"),
        F.min("value").alias("min"),
        F.max("value").alias("max"),
    )
    quartiles = exact_percentiles(long, "value", [0.25, 0.5, 0.75], by=[*by, "column"]).select(
        *by, "column", F.col("q0").alias("q1"), F.col("q1").alias("median"), F.col("q2").alias("q3"))
    return basic.join(quartiles, [*by, "column"], "left").select(
        *by, "column", F.col("n").cast("long").alias("n"), "missing", "mean", "stddev", "min",
        "q1", "median", "q3", "max")


def correlation(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Pearson correlation and sample covariance of every column pair, on pairwise-complete rows.

    Each row becomes one entry per column pair (``k``, both values, or nulls when either is
    missing) and one grouped aggregation by pair computes everything: the partial aggregate
    leaves one row per pair in each task, so only pairs-many rows are shuffled. Undefined
    values (fewer than two rows, a constant column) are null.
    """
    pairs = [(a, b) for i, a in enumerate(columns) for b in columns[i + 1:]]
    values = {c: nan_to_null(F.col(c).cast("double")) for c in columns}
    entries = []
    for k, (a, b) in enumerate(pairs):
        both = values[a].isNotNull() & values[b].isNotNull()
        entries.append(F.struct(F.lit(k).alias("k"), F.when(both, values[a]).alias("x"),
                                F.when(both, values[b]).alias("y")))
    long = df.select(F.explode(F.array(*entries)).alias("p")).select("p.*")
    per_pair = long.groupBy("k").agg(
        F.count("x").alias("n"), F.covar_samp("x", "y").alias("cov"), F.var_samp("x").alias("va"),
        F.var_samp("y").alias("vb"), pearson(F.col("x"), F.col("y")).alias("r"))
    names = F.array(*[F.struct(F.lit(a).alias("a"), F.lit(b).alias("b")) for a, b in pairs])
    defined = (F.col("n") >= 2) & (F.col("va") > 0) & (F.col("vb") > 0)
    return per_pair.select(
        F.element_at(names, F.col("k") + 1)["a"].alias("a"), F.element_at(names, F.col("k") + 1)["b"].alias("b"),
        F.col("n").cast("long").alias("n"),
        F.when(F.col("n") >= 2, F.col("cov")).alias("covariance"),
        F.when(defined, F.col("r")).alias("correlation"),
    )


def chi_square_upper_tail(statistic: float, dof: int) -> float | None:
    """P(X >= statistic) for a chi-square variable with ``dof`` degrees of freedom."""
    if dof <= 0 or statistic is None:
        return None
    a, x = dof / 2.0, statistic / 2.0
    if x <= 0:
        return 1.0
    gln = math.lgamma(a)
    if x < a + 1:  # series for the lower regularised gamma
        term = total = 1.0 / a
        ap = a
        for _ in range(10000):
            ap += 1
            term *= x / ap
            total += term
            if abs(term) < abs(total) * 1e-16:
                break
        return max(0.0, 1.0 - total * math.exp(-x + a * math.log(x) - gln))
    # continued fraction for the upper regularised gamma (modified Lentz)
    tiny = 1e-300
    b = x + 1 - a
    c, d = 1 / tiny, 1 / b
    h = d
    for i in range(1, 10000):
        an = -i * (i - a)
        b += 2
        d = an * d + b
        d = tiny if abs(d) < tiny else d
        c = b + an / c
        c = tiny if abs(c) < tiny else c
        d = 1 / d
        delta = d * c
        h *= delta
        if abs(delta - 1) < 1e-16:
            break
    return math.exp(-x + a * math.log(x) - gln) * h


def chi_square(df: DataFrame, a: str, b: str) -> DataFrame:
    """Uncorrected chi-square test of independence of two categorical columns.

    Rows with either value null are dropped. Empty cells contribute their expected count,
    and expected counts over all cells sum to n, so the statistic needs only the observed
    cells: sum over observed of (O - E)^2 / E, plus n minus the sum of observed-cell E.
    """
    data = df.where(F.col(a).isNotNull() & F.col(b).isNotNull()).select(
        F.col(a).alias("a"), F.col(b).alias("b"))
    cells = cut_lineage(data.groupBy("a", "b").agg(F.count("*").alias("o")))
    rows = cut_lineage(cells.groupBy("a").agg(F.sum("o").alias("ra")))
    cols = cut_lineage(cells.groupBy("b").agg(F.sum("o").alias("cb")))
    rows_b, r = broadcast_if_small(rows)
    cols_b, c = broadcast_if_small(cols)
    n = rows.agg(F.sum("ra")).first()[0] or 0
    if n == 0:
        stat, dof = None, 0
    else:
        e = F.col("ra") * F.col("cb") / F.lit(float(n))
        agg = cells.join(rows_b, "a").join(cols_b, "b").agg(
            F.sum((F.col("o") - e) * (F.col("o") - e) / e).alias("chi"), F.sum(e).alias("e_obs")).first()
        stat = float(agg["chi"]) + (float(n) - float(agg["e_obs"]))
        dof = (r - 1) * (c - 1)
    p = chi_square_upper_tail(stat, dof) if dof > 0 else None
    spark = df.sparkSession
    return spark.createDataFrame([(int(n), stat, int(dof), p)], "n BIGINT, statistic DOUBLE, dof INT, p_value DOUBLE")


def histogram(df: DataFrame, value: str, bins: int) -> DataFrame:
    """Equal-width histogram over [min, max] with every bin listed, empty ones included.

    Bins are [low, high) and the last also holds max. A value's bin is checked against the
    same edge values that are reported, so no row lands on the wrong side of an edge.
    """
    spark = df.sparkSession
    data = df.select(F.col(value).cast("double").alias("x")).where(F.col("x").isNotNull() & ~F.isnan("x"))
    stats = data.agg(F.min("x").alias("lo"), F.max("x").alias("hi"), F.count("*").alias("n")).first()
    lo, hi, n = stats["lo"], stats["hi"], stats["n"]
    edges = spark.range(1, bins + 1).select(F.col("id").cast("int").alias("bin"))
    if n == 0:
        return edges.select("bin", F.lit(None).cast("double").alias("low"), F.lit(None).cast("double").alias("high"),
                            F.lit(0).cast("long").alias("count"), F.lit(None).cast("double").alias("density"))
    width = (hi - lo) / bins
    if width == 0:
        counted = data.select(F.lit(1).alias("bin"))
    else:
        k0 = F.least(F.greatest(F.floor((F.col("x") - F.lit(lo)) / F.lit(width)) + 1, F.lit(1)), F.lit(bins))
        low_k0 = F.lit(lo) + (k0 - 1) * F.lit(width)
        high_k0 = F.lit(lo) + k0 * F.lit(width)
        k = (F.when(F.col("x") < low_k0, k0 - 1)
             .when((F.col("x") >= high_k0) & (k0 < bins), k0 + 1).otherwise(k0))
        counted = data.select(k.cast("int").alias("bin"))
    counts = counted.groupBy("bin").agg(F.count("*").alias("count"))
    low = F.lit(lo) + (F.col("bin") - 1) * F.lit(width)
    high = F.when(F.col("bin") == bins, F.lit(hi)).otherwise(F.lit(lo) + F.col("bin") * F.lit(width))
    out = edges.join(counts, "bin", "left").select(
        "bin", low.alias("low"), high.alias("high"),
        F.coalesce("count", F.lit(0)).cast("long").alias("count"))
    density = F.col("count") / (F.lit(float(n)) * (F.col("high") - F.col("low")))
    return out.withColumn("density", F.when(F.col("high") > F.col("low"), density))


def box_stats(df: DataFrame, value: str, by: Sequence[str]) -> DataFrame:
    """Box-plot numbers per group: quartiles, IQR, 1.5 IQR whiskers and outlier counts.

    Rows are read once and counted per distinct value; everything else comes from the counts.
    """
    by = list(by)
    data = df.select(*by, F.col(value).cast("double").alias("x")).where(F.col("x").isNotNull())
    data = cut_lineage(data.groupBy(*by, "x").agg(F.count("*").alias("c")))
    q = exact_percentiles(data, "x", [0.25, 0.5, 0.75], by=by, weight="c").select(
        *by, "n", F.col("q0").alias("q1"), F.col("q1").alias("median"), F.col("q2").alias("q3"))
    q = cut_lineage(q.withColumn("iqr", F.col("q3") - F.col("q1")))
    q_b, _ = broadcast_if_small(q)
    fence_lo = F.col("q1") - 1.5 * F.col("iqr")
    fence_hi = F.col("q3") + 1.5 * F.col("iqr")
    agg = data.join(q_b, by).groupBy(*by).agg(
        F.min(F.when(F.col("x") >= fence_lo, F.col("x"))).alias("low_whisker"),
        F.max(F.when(F.col("x") <= fence_hi, F.col("x"))).alias("high_whisker"),
        F.sum(F.when(F.col("x") < fence_lo, F.col("c")).otherwise(0)).alias("outliers_low"),
        F.sum(F.when(F.col("x") > fence_hi, F.col("c")).otherwise(0)).alias("outliers_high"),
    )
    return q.join(agg, by).select(*by, "n", "q1", "median", "q3", "iqr", "low_whisker", "high_whisker",
                                  "outliers_low", "outliers_high")
