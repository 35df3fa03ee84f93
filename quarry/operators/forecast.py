"""Forecasts of many daily series at once from their weekday pattern and trend."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Weeks before the first forecast day that a forecast looks at.
WEEKS = 16
# A trend counts in part from this many standard errors on, in full only far beyond.
SURE = 2.0


def whole_days(daily: DataFrame, series: DataFrame, first: dt.date, days: int) -> DataFrame:
    """``key, day, value`` for every series and day from ``first`` on; days without a row count 0."""
    calendar = F.explode(F.sequence(F.lit(first), F.lit(first + dt.timedelta(days=days - 1))))
    return series.select("key", calendar.alias("day")).join(daily, ["key", "day"], "left").select(
        "key", "day", F.coalesce("value", F.lit(0)).alias("value"))


def weeks_after(start: dt.date, day: str | Column = "day") -> Column:
    """Whole weeks from ``start`` to a day: -1 in the week before it, 0 from ``start`` on."""
    return F.floor(F.datediff(day, F.lit(start)) / 7)


def forecast_weekly(daily: DataFrame, start: dt.date, days: int, weeks: int = WEEKS, sure: float = SURE) -> DataFrame:
    """Expected values of each series from ``start`` on: ``key, day, forecast``.

    ``daily`` has ``key, day, value``; only days before ``start`` are read. A day is expected to
    be like the mean of its weekday, plus the series' weekly trend. The trend is shrunk by its
    uncertainty, to nothing where chance explains it, so noise is not carried into the future.
    """
    past = daily.where(F.col("day") < F.lit(start))
    known = past.select("key").distinct()
    rows = whole_days(past, known, start - dt.timedelta(weeks=weeks), 7 * weeks).select(
        "key", F.weekday("day").alias("weekday"), weeks_after(start).alias("week"), F.col("value").cast("double").alias("value"))
    usual = rows.groupBy("key", "weekday").agg(F.avg("value").alias("usual"))
    # Every weekday occurs once in each week, so what is left over carries the whole trend.
    rest = rows.join(usual, ["key", "weekday"]).withColumn("rest", F.col("value") - F.col("usual"))
    # What is left over has mean 0. Plain sums of whole values over 16 weeks are exact, so that a
    # forecast does not depend on the order in which Spark adds them up.
    middle = F.avg("week")
    fits = rest.groupBy("key").agg(F.avg(F.col("rest") * F.col("week")).alias("together"), (F.avg(F.col("week") * F.col("week")) - middle * middle).alias("spread"),
                                   F.avg(F.col("rest") * F.col("rest")).alias("noise"), middle.alias("middle"), F.count("*").alias("n"))
    slope = F.try_divide(F.col("together"), F.col("spread"))
    explained = slope * F.col("together")
    # A trend that explains everything has no doubt; one that explains nothing (null) gets no trust.
    doubt = F.try_divide(F.greatest(F.col("noise") - explained, F.lit(0.0)), F.col("n") * explained)
    trust = F.greatest(F.lit(0.0), 1 - F.lit(sure**2) * doubt)
    trends = fits.select("key", F.coalesce(slope * trust, F.lit(0.0)).alias("trend"), "middle")
    ahead = known.select("key", F.explode(F.sequence(F.lit(start), F.lit(start + dt.timedelta(days=days - 1)))).alias("day"))
    expected = F.col("usual") + F.col("trend") * (weeks_after(start) - F.col("middle"))
    return ahead.withColumn("weekday", F.weekday("day")).join(usual, ["key", "weekday"]).join(trends, "key").select(
        "key", "day", F.greatest(expected, F.lit(0.0)).alias("forecast"))
