"""The nearest other vector within a small distance, found without comparing all pairs."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quarry.sources.storage import cut_lineage

DECIMALS = 6
# Shares of the radius that are searched one after the other. Most vectors of a dense cluster
# find their nearest one in the fine cells of an early step and leave the wider search.
STEPS = (1 / 16, 1 / 4, 1)


def difference(a: str | Column, b: str | Column) -> Column:
    """Mean absolute difference of two equally long vectors, rounded."""
    total = F.aggregate(F.zip_with(a, b, lambda x, y: F.abs(x - y)), F.lit(0.0), lambda s, x: s + x)
    return F.round(total / F.size(a), DECIMALS)


def _contrast(vector: str, signs: Sequence[int]) -> Column:
    signed = F.zip_with(vector, F.array(*[F.lit(float(s)) for s in signs]), lambda x, s: x * s)
    return F.aggregate(signed, F.lit(0.0), lambda t, x: t + x) / len(signs)


def _within(queries: DataFrame, points: DataFrame, radius: float, contrasts: int) -> DataFrame:
    """``first, near``: for each query vector its best partner (difference, id) within ``radius``.

    Points lie in cells four radii wide, one axis for each contrast; a query visits every
    cell its radius touches, at most two along an axis.
    """
    reach, width = radius + 10.0**-DECIMALS, 4 * radius
    cell = [F.floor(F.col("at")[k] / width) for k in range(contrasts)]
    placed = points.select(F.col("first").alias("other"), F.col("v").alias("w"), F.col("at").alias("there"), F.xxhash64(*cell).alias("cell"))
    asked = queries.select("first", "v", "at")
    for k in range(contrasts):
        ends = F.array(F.floor((F.col("at")[k] - reach) / width), F.floor((F.col("at")[k] + reach) / width))
        asked = asked.withColumn(f"c{k}", F.explode(F.array_distinct(ends)))
    asked = asked.select("first", "v", "at", F.xxhash64(*[f"c{k}" for k in range(contrasts)]).alias("cell"))
    close = F.col("first") != F.col("other")
    for k in range(contrasts):
        close = close & (F.abs(F.col("at")[k] - F.col("there")[k]) <= reach)
    pairs = asked.join(placed, "cell").where(close).select("first", "other", difference("v", "w").alias("difference"))
    return pairs.where(F.col("difference") <= radius).groupBy("first").agg(F.min(F.struct("difference", "other")).alias("near"))


def nearest_vectors(vectors: DataFrame, radius: float, contrasts: Sequence[Sequence[int]], steps: Sequence[float] = STEPS) -> DataFrame:
    """For each vector the nearest other one, if their mean absolute difference is at most ``radius``.

    ``vectors`` has a unique ``id`` and an array ``v`` of doubles, equally long in all rows.
    Returns ``id, near_id, difference``; ties go to the smallest id, and vectors with none
    near are left out.

    A contrast is a list of +1 and -1, one for each entry. However the signs fall, the signed
    means of two vectors differ by no more than their mean absolute difference, so partners
    always lie in cells that touch: no pair is missed. Contrasts that vary a lot among the
    vectors keep cells small. Equal vectors are searched for once, whatever their number.
    """
    vectors = cut_lineage(vectors.select("id", "v"))
    members = vectors.join(vectors.groupBy("v").agg(F.min("id").alias("first")), "v").select("id", "first")
    members = cut_lineage(members)
    second = members.where(F.col("id") > F.col("first")).groupBy("first").agg(F.min("id").alias("second"))
    at = F.array(*[_contrast("v", signs) for signs in contrasts])
    points = vectors.join(members.where(F.col("id") == F.col("first")), "id").join(second, "first", "left")
    points = cut_lineage(points.select("first", "second", "v", at.alias("at")))

    found, left = None, points
    for step in steps:
        near = cut_lineage(_within(left, points, radius * step, len(contrasts)))
        found = near if found is None else found.unionAll(near)
        # A copy is as near as can be, so vectors that have one need no wider search.
        left = left.where(F.col("second").isNull()).join(near, "first", "left_anti")

    best = points.select("first", "second").join(found, "first", "left")
    copy = F.when(F.col("id") == F.col("first"), F.col("second")).otherwise(F.col("first"))
    own = F.when(F.col("second").isNotNull(), F.struct(F.lit(0.0).alias("difference"), copy.alias("other")))
    chosen = members.join(best, "first").select("id", F.least(own, F.col("near")).alias("near"))
    return chosen.where(F.col("near").isNotNull()).select("id", F.col("near.other").alias("near_id"), F.col("near.difference").alias("difference"))
