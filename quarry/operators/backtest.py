"""Path-dependent figures of a price series from segments that are computed apart and then merged."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.operators.ranking import grouped_positions

# Bars that one task replays at a time.
SEGMENT = 50_000
# Means closer than this count as equal.
TOLERANCE = 1e-6

_SUMMARY = ("key STRING, segment BIGINT, bars BIGINT, trades BIGINT, growth DOUBLE, peak DOUBLE, low DOUBLE, "
            "drawdown DOUBLE, first_close DOUBLE, last_close DOUBLE")


def crossover_positions(close: np.ndarray, short: int, long: int) -> np.ndarray:
    """1 where the mean of the last ``short`` closes exceeds that of the last ``long`` ones, else 0."""
    held = np.zeros(len(close), np.int64)
    if len(close) >= long:
        means = [np.lib.stride_tricks.sliding_window_view(close, n).mean(axis=1)[-(len(close) - long + 1):] for n in (short, long)]
        held[long - 1:] = means[0] > means[1] + TOLERANCE
    return held


def _replay(short: int, long: int):
    """Summary of one segment; its first ``long`` bars may belong to the segment before."""
    def run(key: tuple, bars: pd.DataFrame) -> pd.DataFrame:
        bars = bars.sort_values("place")
        close, own = bars["close"].to_numpy(float), bars["place"].to_numpy() // bars["size"].iloc[0] == key[1]
        held = crossover_positions(close, short, long)
        before = np.concatenate([[0], held[:-1]])
        step = np.where(before == 1, close / np.concatenate([close[:1], close[:-1]]), 1.0)[own]
        equity = np.cumprod(step)
        peak = np.maximum.accumulate(equity)
        return pd.DataFrame([(key[0], key[1], len(step), int(((held == 1) & (before == 0))[own].sum()), equity[-1], peak[-1], equity.min(),
                              (1 - equity / peak).max(), close[own][0], close[-1])], columns=[c.split()[0] for c in _SUMMARY.split(", ")])
    return run


def crossover_backtest(bars: DataFrame, key: str, at: str, close: str, short: int = 5, long: int = 20, segment: int = SEGMENT) -> DataFrame:
    """Follow a moving-average crossover per series: trades, final equity and worst drawdown.

    A series is held after a bar whose ``short`` mean exceeds its ``long`` mean, and equity
    then grows with the close. Series are cut into segments, each with the bars before it that
    its first means need, so a long series is spread over many tasks. A segment is summed up
    by its growth, highest and lowest equity and drawdown, relative to its start, and merging
    two summaries in order gives the summary of both.

    Columns: ``key``, ``bars``, ``trades``, ``final_equity``, ``hold_equity``, ``max_drawdown``.
    """
    placed = grouped_positions(bars.select(F.col(key).alias("key"), F.col(at).alias("at"), F.col(close).cast("double").alias("close")),
                               ["key"], [F.col("at")]).withColumnRenamed("_start", "place")
    size = F.lit(segment).cast("long")
    own = F.floor(F.col("place") / size)
    last = F.floor((F.col("place") + long) / size)
    spread = placed.withColumn("segment", F.explode(F.sequence(own, F.least(last, F.floor((F.col("_total") - 1) / size)))))
    parts = spread.select("key", "segment", "place", "close", size.alias("size")).groupBy("key", "segment").applyInPandas(_replay(short, long), _SUMMARY)
    start = F.struct(F.lit(0).cast("long").alias("bars"), F.lit(0).cast("long").alias("trades"), F.lit(1.0).alias("growth"),
                     F.lit(1.0).alias("peak"), F.lit(0.0).alias("drawdown"))

    def merge(a, b):
        return F.struct((a["bars"] + b["bars"]).alias("bars"), (a["trades"] + b["trades"]).alias("trades"), (a["growth"] * b["growth"]).alias("growth"),
                        F.greatest(a["peak"], a["growth"] * b["peak"]).alias("peak"),
                        F.greatest(a["drawdown"], b["drawdown"], 1 - a["growth"] * b["low"] / a["peak"]).alias("drawdown"))

    # One summary per segment of a series.
    merged = parts.groupBy("key").agg(F.array_sort(F.collect_list(F.struct(*[c.split()[0] for c in _SUMMARY.split(", ")[1:]]))).alias("parts"))
    total = merged.select("key", "parts", F.aggregate("parts", start, merge).alias("t"))
    return total.select("key", "t.bars", "t.trades", F.col("t.growth").alias("final_equity"),
                        (F.element_at("parts", -1)["last_close"] / F.element_at("parts", 1)["first_close"]).alias("hold_equity"),
                        F.col("t.drawdown").alias("max_drawdown"))
