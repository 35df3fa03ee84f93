"""Joins on the version that was valid at a time."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def version_periods(versions: DataFrame, key: str, since: str, tie: str) -> DataFrame:
    """Versions with ``valid_until``, the start of the key's next one (null for the latest).

    Of versions that start together, the one with the smallest ``tie`` counts.
    """
    first = F.row_number().over(Window.partitionBy(key, since).orderBy(tie))
    single = versions.withColumn("valid_until", first).where("valid_until = 1")
    return single.withColumn("valid_until", F.lead(since).over(Window.partitionBy(key).orderBy(since)))


def join_as_of(rows: DataFrame, versions: DataFrame, key: str, at: str, since: str, tie: str) -> DataFrame:
    """``rows`` with the columns of the version of their ``key`` that was valid at ``at``.

    A version is valid from ``since`` until the next one starts. Rows before the first
    version, or with an unknown or null key, drop out. Each row meets its version by an
    equality join on the key, filtered by the period, so nothing is sorted by time.
    """
    periods = version_periods(versions.withColumnRenamed(key, "version_key"), "version_key", since, tie)
    valid = (F.col(at) >= F.col(since)) & (F.col("valid_until").isNull() | (F.col(at) < F.col("valid_until")))
    return rows.join(periods, (F.col(key) == F.col("version_key")) & valid).drop("version_key", "valid_until")
