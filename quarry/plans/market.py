"""Market quotes: validated ticks, minute bars, daily indicators and return correlations."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quarry.operators import backtest
from quarry.operators.comoments import pairwise_correlation
from quarry.operators.portfolio import minimum_variance, mixed
from quarry.operators.ranking import top_k_per_group
from quarry.operators.series import ohlc_bars, trailing
from quarry.sources import ingest
from quarry.sources.storage import cut_lineage, output_path, write_table
from quarry.sources.tables import read_table


def quotes(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "quotes")


def ingest_quotes(spark: SparkSession, root: str) -> DataFrame:
    """Drop replays, quarantine bad ticks and write the clean tick table by trade date."""
    return ingest.ingest_quotes(quotes(spark, root), output_path(spark, "quotes_clean"),
                                output_path(spark, "quotes_quarantine"))


def valid_ticks(spark: SparkSession, root: str) -> DataFrame:
    return ingest.clean_quotes(quotes(spark, root))[0]


def minute_bars(ticks: DataFrame) -> DataFrame:
    bars = ohlc_bars(ticks, ["symbol"], F.date_trunc("minute", "ts").cast("timestamp_ntz"), "price", "size",
                     "quote_id")
    return bars.withColumnRenamed("_period", "minute").select(
        "symbol", "minute", "open", "high", "low", "close", "volume", "trades", "vwap")


def market_bars(spark: SparkSession, root: str) -> DataFrame:
    """One-minute OHLCV bars per symbol from clean ticks, written by calendar date."""
    bars = minute_bars(valid_ticks(spark, root)).withColumn("date", F.to_date("minute"))
    stored = write_table(bars, output_path(spark, "market_bars"), partition_by=["date"])
    return stored.drop("date")


def rolling_indicators(spark: SparkSession, root: str) -> DataFrame:
    """Daily close, return, five-day moving average and five-day return volatility per symbol."""
    ticks = valid_ticks(spark, root)
    daily = ticks.groupBy("symbol", "trade_date").agg(
        F.max_by("price", F.struct("ts", "quote_id")).alias("close"))
    by_day = Window.partitionBy("symbol").orderBy("trade_date")
    daily = daily.withColumn("ret", F.col("close") / F.lag("close").over(by_day) - 1)
    five = trailing(["symbol"], ["trade_date"], 5)
    return daily.select(
        "symbol", "trade_date", "close", "ret",
        F.when(F.count("close").over(five) == 5, F.avg("close").over(five)).alias("ma5"),
        F.when(F.count("ret").over(five) == 5, F.stddev_samp("ret").over(five)).alias("vol5"),
    )


MIN_COMMON_MINUTES = 30


def minute_returns(spark: SparkSession, root: str) -> DataFrame:
    """``symbol, minute, r``: close over the previous minute's close, where both bars exist."""
    bars = minute_bars(valid_ticks(spark, root)).select("symbol", "minute", "close")
    prev = bars.select("symbol", (F.col("minute") + F.expr("INTERVAL 1 MINUTE")).alias("minute"),
                       F.col("close").alias("prev_close"))
    return bars.join(prev, ["symbol", "minute"]).select(
        "symbol", "minute", (F.col("close") / F.col("prev_close") - 1).alias("r"))


def symbol_return_correlation(spark: SparkSession, root: str) -> DataFrame:
    """Pearson correlation of one-minute returns for every symbol pair over shared minutes.

    Co-moments are accumulated per block of symbols and trading day with matrix products,
    then summed per pair, so no row is ever emitted per pair and minute.
    """
    rets = minute_returns(spark, root).withColumn("day", F.to_date("minute"))
    return pairwise_correlation(rets, "symbol", "minute", "r", "day", min_common=MIN_COMMON_MINUTES)


def crossover_backtest(spark: SparkSession, root: str) -> DataFrame:
    """Backtest of a 5 over 20 bar moving-average crossover on one-minute bars, against holding."""
    return backtest.crossover_backtest(minute_bars(valid_ticks(spark, root)), "symbol", "minute", "close").withColumnRenamed("key", "symbol")


NEIGHBOURS = 10


def symbol_return_neighbours(spark: SparkSession, root: str) -> DataFrame:
    """For each symbol the ten others whose one-minute returns correlate most with its own.

    Every pair is compared, by sums of symbol blocks; only the best of each symbol are returned.
    """
    pairs = symbol_return_correlation(spark, root).where(F.col("correlation").isNotNull())
    both = F.array(F.struct(F.col("a").alias("symbol"), F.col("b").alias("neighbour")), F.struct(F.col("b").alias("symbol"), F.col("a").alias("neighbour")))
    sides = pairs.select(F.explode(both).alias("s"), "n", "correlation").select("s.*", "n", "correlation")
    best = top_k_per_group(sides, ["symbol"], [F.round("correlation", 9).desc(), F.asc("neighbour")], NEIGHBOURS)
    return best.select("symbol", "rank", "neighbour", "n", "correlation")


def minimum_variance_portfolio(spark: SparkSession, root: str) -> DataFrame:
    """The long-only mix of symbols with the least risk, and its risk on the last trading day against equal weights.

    Weights are learnt from the one-minute returns of all earlier days, for symbols that traded
    on each of them. A symbol returns 0 in minutes without a trade.
    """
    bars = minute_bars(valid_ticks(spark, root)).select(F.col("symbol").alias("key"), F.col("minute").alias("at"), "close")
    before = F.lag("close").over(Window.partitionBy("key").orderBy("at"))
    bars = cut_lineage(bars.select("key", "at", F.to_date("at").alias("day"), F.coalesce(F.col("close") / before - 1, F.lit(0.0)).alias("r")))
    minutes = {r.day: r.n for r in bars.groupBy("day").agg(F.count_distinct("at").alias("n")).collect()}
    last = max(minutes, default=None)
    early, late = bars.where(F.col("day") < F.lit(last)), bars.where(F.col("day") == F.lit(last))
    steady = cut_lineage(early.groupBy("key").agg(F.count_distinct("day").alias("days")).where(F.col("days") == len(minutes) - 1).select("key"))
    n = sum(count for day, count in minutes.items() if day != last)
    weights = cut_lineage(minimum_variance(early, steady, n))

    def risk(shares: DataFrame) -> float | None:
        """Population variance of a mix over the last day; minutes without a trade count as 0."""
        total = mixed(late, shares).agg(F.sum("mix").alias("s"), F.sum(F.col("mix") * F.col("mix")).alias("q")).first()
        return None if last is None else (total.q or 0.0) / minutes[last] - ((total.s or 0.0) / minutes[last]) ** 2

    equal = weights.select("key", F.lit(1 / max(weights.count(), 1)).alias("weight"))
    return weights.select(F.col("key").alias("symbol"), "weight", F.lit(risk(weights)).cast("double").alias("test_variance"),
                          F.lit(risk(equal)).cast("double").alias("equal_variance"))
