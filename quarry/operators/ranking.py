"""Ranking without funnelling data through one task."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quarry.operators.sizing import broadcast_if_small
from quarry.sources.storage import cut_lineage


def top_k_per_group(df: DataFrame, by: Sequence[str], order: Sequence[Column], k: int,
                    rank_name: str = "rank") -> DataFrame:
    """Rows ranked 1..k within each group by ``order`` (which must be a total order)."""
    w = Window.partitionBy(*by).orderBy(*order)
    return (df.withColumn(rank_name, F.row_number().over(w).cast("int"))
            .where(F.col(rank_name) <= k))


def global_positions(df: DataFrame, order: Sequence[Column], weight: Column | None = None) -> DataFrame:
    """Add ``_start`` and ``_end``: the total weight before and through each row in ``order``.

    With no weight every row weighs 1, so ``_start`` is the 0-based global row number.
    Rows are range-partitioned on ``order`` and numbered within each range; the per-range
    totals (one row per partition) become offsets through a broadcast join, so no task ever
    sees more than one range. ``order`` must be a total order for the result to be stable.
    """
    w = weight if weight is not None else F.lit(1).cast("long")
    parts = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    ranged = df.withColumn("_w", w.cast("long")).repartitionByRange(parts, *order).withColumn(
        "_pid", F.spark_partition_id())
    local = Window.partitionBy("_pid").orderBy(*order).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    numbered = cut_lineage(ranged.withColumn("_local_end", F.sum("_w").over(local)))
    sizes = numbered.groupBy("_pid").agg(F.sum("_w").alias("_size"))
    # One row per partition: the running offset runs in a single task by design.
    offsets = sizes.withColumn(
        "_offset",
        F.coalesce(F.sum("_size").over(Window.partitionBy(F.lit(0)).orderBy("_pid").rowsBetween(
            Window.unboundedPreceding, -1)), F.lit(0)),
    ).select("_pid", "_offset")
    offsets_b, _ = broadcast_if_small(cut_lineage(offsets))
    return (
        numbered.join(offsets_b, "_pid")
        .withColumn("_end", F.col("_offset") + F.col("_local_end"))
        .withColumn("_start", F.col("_end") - F.col("_w"))
        .drop("_pid", "_offset", "_local_end", "_w")
    )


def grouped_positions(df: DataFrame, by: Sequence[str], order: Sequence[Column], weight: Column | None = None) -> DataFrame:
    """:func:`global_positions` within each group, and the group's total weight as ``_total``.

    Rows are numbered over all groups at once and each group's first position is taken off,
    so a group of any size is spread over as many tasks as it needs. A null is a group.
    """
    ranked = global_positions(df, [*map(F.col, by), *order], weight)
    keys = [f"_group{i}" for i in range(len(by))]
    groups = ranked.groupBy(*[F.col(c).alias(k) for c, k in zip(by, keys)]).agg(
        F.min("_start").alias("_first"), F.max("_end").alias("_last"))
    groups, _ = broadcast_if_small(cut_lineage(groups))
    same = reduce(Column.__and__, [F.col(c).eqNullSafe(F.col(k)) for c, k in zip(by, keys)])
    return ranked.join(groups, same).withColumns({
        "_start": F.col("_start") - F.col("_first"), "_end": F.col("_end") - F.col("_first"),
        "_total": F.col("_last") - F.col("_first")}).drop(*keys, "_first", "_last")


def equal_groups(position: Column, n: Column, groups: int) -> Column:
    """1-based group of a 0-based ``position`` when ``n`` rows split into ``groups`` near-equal groups.

    Earlier groups take the remainder, so sizes differ by at most one and never grow.
    """
    q = F.floor(n / groups)
    r = n - q * groups
    big = r * (q + 1)
    return F.when(position < big, F.floor(position / (q + 1)) + 1).otherwise(
        F.floor((position - big) / F.greatest(q, F.lit(1))) + r + 1).cast("int")
