"""What has arrived per calendar day, so that incremental jobs notice days that changed."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.sources.storage import file_stamps, path_exists

_LOG = "file STRING, stamp STRING, day DATE, n BIGINT, latest BIGINT"
# Size and modification time: another stamp means that a file was written anew.
_STAMP = "concat_ws('-', _metadata.file_size, unix_millis(_metadata.file_modification_time))"


def _per_day(rows: DataFrame, arrived: str, *by) -> DataFrame:
    micros = F.unix_micros(F.max(F.col(arrived).cast("timestamp")))
    return rows.where(F.col(arrived).isNotNull()).groupBy(*by, F.to_date(arrived).alias("day")).agg(
        F.count("*").alias("n"), micros.alias("latest"))


def _logged(rows: DataFrame, arrived: str, log: str) -> DataFrame:
    """Counts per file and day of all files of ``rows``, reading only those that ``log`` lacks."""
    spark = rows.sparkSession
    files = spark.createDataFrame(list(file_stamps(spark, rows.inputFiles()).items()), "file STRING, stamp STRING")
    known = path_exists(spark, log)
    if known:
        read = spark.read.schema(_LOG).parquet(log).select("file", "stamp").distinct()
        new = [r.file for r in files.join(read, ["file", "stamp"], "left_anti").collect()]
        # The scan leaves out whole files by this filter.
        rows = rows.where(F.col("_metadata.file_path").isin(new))
    if not known or new:
        found = _per_day(rows, arrived, F.col("_metadata.file_path").alias("file"), F.expr(_STAMP).alias("stamp"))
        found.select("file", "stamp", "day", "n", "latest").write.mode("append").parquet(log)
    counts = spark.read.schema(_LOG).parquet(log).dropDuplicates(["file", "stamp", "day"])
    return counts.join(files, ["file", "stamp"], "left_semi")


def arrivals(rows: DataFrame, arrived: str, log: str | None = None) -> dict[dt.date, str]:
    """Row count and latest arrival of every day, as a short text; one row per day reaches the driver.

    A day that was read while its rows were still coming in, or that gets more rows later,
    has another text the next time. Only the arrival column is read. With a ``log`` folder,
    the counts of each input file are kept there, so that only new or rewritten files are
    read the next time; rows that come from no file are always read.
    """
    if log and rows.inputFiles():
        days = _logged(rows, arrived, log).groupBy("day").agg(F.sum("n").alias("n"), F.max("latest").alias("latest"))
    else:
        days = _per_day(rows, arrived)
    found = days.select("day", F.concat_ws("-", "n", "latest").alias("seen")).collect()
    return {r["day"]: r["seen"] for r in sorted(found, key=lambda r: r["day"])}
