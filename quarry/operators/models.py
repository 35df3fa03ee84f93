"""Model fitting and evaluation on DataFrames.

Linear models and PCA need only a few sufficient statistics (means and centred
cross-products), gathered in one aggregation pass and solved on the driver: the driver
holds a d-by-d matrix for d features, never rows. Iterative models (logistic regression,
trees, neural networks, k-means) run in MLlib.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quarry.operators.ranking import global_positions, grouped_positions


def column_moments(df: DataFrame, cols: Sequence[str]) -> tuple[int, np.ndarray, np.ndarray]:
    """Row count, means and sample standard deviations of ``cols`` (rows must be complete)."""
    row = df.agg(F.count("*").alias("n"), *[F.avg(c).alias(f"m{i}") for i, c in enumerate(cols)],
                 *[F.stddev_samp(c).alias(f"s{i}") for i, c in enumerate(cols)]).first()
    means = np.array([row[f"m{i}"] if row[f"m{i}"] is not None else np.nan for i in range(len(cols))], float)
    sds = np.array([row[f"s{i}"] if row[f"s{i}"] is not None else np.nan for i in range(len(cols))], float)
    return int(row["n"]), means, sds


def centred_cross_products(df: DataFrame, cols: Sequence[str], means: np.ndarray) -> np.ndarray:
    """Matrix of sums of (x_i - mean_i)(x_j - mean_j) over complete rows, in one pass."""
    d = len(cols)
    centred = [F.col(c) - F.lit(float(m)) for c, m in zip(cols, means)]
    aggs = [F.sum(centred[i] * centred[j]).alias(f"c{i}_{j}") for i in range(d) for j in range(i, d)]
    row = df.agg(*aggs).first()
    out = np.zeros((d, d))
    for i in range(d):
        for j in range(i, d):
            out[i, j] = out[j, i] = row[f"c{i}_{j}"] or 0.0
    return out


def least_squares(df: DataFrame, features: Sequence[str], label: str, l2: float = 0.0,
                  standardise: bool = False) -> dict:
    """Fit ``label ~ intercept + features`` minimising (1/(2n)) RSS + (l2/2) * |slopes|^2.

    With ``l2 = 0`` this is ordinary least squares. With ``standardise`` each feature is
    centred and divided by its sample deviation first, and slopes are on that scale.
    Returns ``n``, ``intercept``, ``slopes``, ``means``, ``sds``.
    """
    cols = [*features, label]
    n, means, sds = column_moments(df, cols)
    s = centred_cross_products(df, cols, means)
    d = len(features)
    sxx, sxy = s[:d, :d], s[:d, d]
    scale = sds[:d] if standardise else np.ones(d)
    sxx_scaled = sxx / np.outer(scale, scale)
    sxy_scaled = sxy / scale
    slopes = np.linalg.solve(sxx_scaled / n + l2 * np.eye(d), sxy_scaled / n)
    if standardise:
        intercept = means[d]
    else:
        intercept = means[d] - float(slopes @ means[:d])
    return {"n": n, "intercept": float(intercept), "slopes": slopes, "means": means[:d], "sds": sds[:d]}


def linear_prediction(features: Sequence[str], fit: dict, standardise: bool = False) -> Column:
    expr = F.lit(fit["intercept"])
    for i, c in enumerate(features):
        z = (F.col(c) - F.lit(float(fit["means"][i]))) / F.lit(float(fit["sds"][i])) if standardise else F.col(c)
        expr = expr + F.lit(float(fit["slopes"][i])) * z
    return expr


def principal_components(df: DataFrame, cols: Sequence[str]) -> dict:
    """Eigen-decomposition of the sample covariance of the standardised ``cols``.

    Components are ordered by eigenvalue descending and signed so that each one's
    largest-magnitude loading is positive.
    """
    n, means, sds = column_moments(df, cols)
    s = centred_cross_products(df, cols, means)
    cov = s / np.outer(sds, sds) / (n - 1)
    values, vectors = np.linalg.eigh(cov)
    order = np.argsort(values)[::-1]
    values, vectors = values[order], vectors[:, order]
    for k in range(vectors.shape[1]):
        j = int(np.argmax(np.abs(vectors[:, k])))
        if vectors[j, k] < 0:
            vectors[:, k] = -vectors[:, k]
    return {"n": n, "means": means, "sds": sds, "values": values, "vectors": vectors}


def component_score(cols: Sequence[str], pca: dict, k: int) -> Column:
    expr = F.lit(0.0)
    for j, c in enumerate(cols):
        z = (F.col(c) - F.lit(float(pca["means"][j]))) / F.lit(float(pca["sds"][j]))
        expr = expr + F.lit(float(pca["vectors"][j, k])) * z
    return expr


def roc_auc(df: DataFrame, score: str, label: str, by: Sequence[str] = ()) -> DataFrame:
    """Exact area under the ROC curve (ties count half), per group ``by``.

    Scores are first counted per distinct value; each positive then gains the negatives
    ranked below it. Grouped input numbers each group in a window; ungrouped input uses
    range partitioning. Null when a group holds one class only.
    """
    by = list(by)
    counts = df.groupBy(*by, score).agg(
        F.sum(F.when(F.col(label) == 1, 1).otherwise(0)).alias("_pos"),
        F.sum(F.when(F.col(label) == 1, 0).otherwise(1)).alias("_neg"))
    if by:
        ranked = grouped_positions(counts, by, [F.col(score)], weight=F.col("_neg")).withColumnRenamed("_start", "_below")
    else:
        ranked = global_positions(counts, [F.col(score)], weight=F.col("_neg")).withColumnRenamed("_start", "_below")
    area = F.sum(F.col("_pos") * (F.col("_below") + 0.5 * F.col("_neg")))
    pos, neg = F.sum("_pos"), F.sum("_neg")
    agg = [F.when((pos > 0) & (neg > 0), area / (pos * neg)).alias("auc")]
    return ranked.groupBy(*by).agg(*agg) if by else ranked.agg(*agg)


def classification_report(df: DataFrame, label: str, prediction: str, classes: Sequence[int]) -> DataFrame:
    """Per class: support, predicted count, precision, recall, F1; overall accuracy on every row."""
    aggs = [F.count("*").alias("n"), F.sum(F.when(F.col(label) == F.col(prediction), 1).otherwise(0)).alias("ok")]
    for c in classes:
        aggs += [
            F.sum(F.when(F.col(label) == c, 1).otherwise(0)).alias(f"s{c}"),
            F.sum(F.when(F.col(prediction) == c, 1).otherwise(0)).alias(f"p{c}"),
            F.sum(F.when((F.col(label) == c) & (F.col(prediction) == c), 1).otherwise(0)).alias(f"t{c}"),
        ]
    row = df.agg(*aggs)
    parts = []
    for c in classes:
        s, p, t = F.col(f"s{c}"), F.col(f"p{c}"), F.col(f"t{c}")
        precision = F.when(p > 0, t / p)
        recall = F.when(s > 0, t / s)
        f1 = F.when(precision.isNotNull() & recall.isNotNull() & ((precision + recall) > 0),
                    2 * precision * recall / (precision + recall))
        parts.append(row.select(
            F.lit(c).cast("int").alias("class"), s.cast("long").alias("support"), p.cast("long").alias("predicted"),
            precision.alias("precision"), recall.alias("recall"), f1.alias("f1"),
            F.when(F.col("n") > 0, F.col("ok") / F.col("n")).alias("accuracy")))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def log_loss_term(probability: Column, label: Column) -> Column:
    """Negative log-likelihood of one row with the probability clipped to [1e-15, 1 - 1e-15]."""
    p = F.least(F.greatest(probability, F.lit(1e-15)), F.lit(1 - 1e-15))
    return -F.when(label == 1, F.log(p)).otherwise(F.log(1 - p))
