"""Broadcast only what has been measured to be small, and split what is large."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Bounds under which a side computed by a job (frequent itemsets, rules, group totals) is
# shipped to every executor instead of shuffling the large side: both must hold.
BROADCAST_ROW_LIMIT = 2_000_000
BROADCAST_BYTE_LIMIT = 64 * 1024 * 1024
# Estimated size of one part of :func:`spread`: under a million narrow rows in compressed files.
PART_BYTES = 4 * 1024 * 1024


def estimated_bytes(df: DataFrame) -> int:
    """The optimizer's size estimate of ``df``: exact for a cached or freshly stored table."""
    return int(str(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))


def spread(df: DataFrame, *keys: str) -> DataFrame:
    """``df`` dealt out by ``keys`` to parts whose number grows with its estimated size.

    Spark merges the parts of a shuffle by their compressed size, so that a task may get many
    millions of narrow rows, and every aggregation that follows in the task holds their keys in
    memory. It keeps a number given here.
    """
    parts = max(math.ceil(estimated_bytes(df) / PART_BYTES), df.sparkSession.sparkContext.defaultParallelism)
    return df.repartition(parts, *keys)


def broadcast_if_small(df: DataFrame, limit: int = BROADCAST_ROW_LIMIT,
                       byte_limit: int = BROADCAST_BYTE_LIMIT) -> tuple[DataFrame, int]:
    """Return ``df`` marked for broadcast when within ``limit`` rows and ``byte_limit`` bytes.

    The caller materialises ``df`` first (cache or stored table), so the count is cheap
    and the size estimate is measured, not guessed. Above either bound the frame is
    returned unmarked and Spark plans a shuffle join instead. Returns the row count too.
    """
    n = df.count()
    small = n <= limit and estimated_bytes(df) <= byte_limit
    return (F.broadcast(df) if small else df), n
