"""Demand forecasts and strategy backtests against plain loops and planted patterns."""

import datetime as dt
import math

import numpy as np
import pytest

from quarry.operators.backtest import crossover_backtest
from quarry.operators.forecast import forecast_weekly
from quarry.plans import market, retail
from quarry.sources.tables import SCHEMAS


def replay(close, short=5, long=20):
    """The backtest as a plain loop over one series."""
    equity = peak = 1.0
    trades, drawdown, held = 0, 0.0, 0
    for i, price in enumerate(close):
        if i and held:
            equity *= price / close[i - 1]
        peak = max(peak, equity)
        drawdown = max(drawdown, 1 - equity / peak)
        now = int(i + 1 >= long and sum(close[i + 1 - short:i + 1]) / short > sum(close[i + 1 - long:i + 1]) / long + 1e-6)
        trades, held = trades + (now and not held), now
    return len(close), trades, equity, close[-1] / close[0], drawdown


@pytest.mark.parametrize("segment", [7, 64, 50_000])
def test_backtest_equals_a_loop_in_any_segments(spark, segment):
    rng = np.random.default_rng(segment)
    series = {name: np.round(100 * np.exp(np.cumsum(rng.normal(0, 0.01, n))), 2).tolist() for name, n in (("A", 400), ("B", 19), ("C", 1), ("D", 20))}
    series["E"] = [50.0] * 90
    rows = [(name, i, c) for name, closes in series.items() for i, c in enumerate(closes)]
    found = crossover_backtest(spark.createDataFrame(rows, "s STRING, at INT, c DOUBLE").repartition(5), "s", "at", "c", segment=segment).collect()
    assert {r.key for r in found} == set(series)
    for r in found:
        assert tuple(r)[1:] == pytest.approx(replay(series[r.key]), abs=1e-9)


def test_backtest_of_market_bars(spark, small):
    bars = market.market_bars(spark, small).toPandas().sort_values("minute").groupby("symbol").close.apply(list)
    found = {r.symbol: tuple(r)[1:] for r in market.crossover_backtest(spark, small).collect()}
    assert set(found) == set(bars.index)
    for symbol, closes in bars.items():
        assert found[symbol] == pytest.approx(replay(closes), abs=1e-9)


START = dt.date(2026, 6, 3)


def test_forecast_follows_weekdays_and_trend_but_not_noise(spark):
    rng, days = np.random.default_rng(5), [START - dt.timedelta(days=i) for i in range(-28, 150)]
    pattern = [10, 20, 30, 40, 50, 60, 0]
    def value(kind, day):
        weeks = math.floor((day - START).days / 7)
        return {"steady": pattern[day.weekday()], "growing": 500 + 10 * weeks + pattern[day.weekday()], "noisy": int(rng.poisson(100))}[kind]

    rows = [(k, d, value(k, d)) for k in ("steady", "growing", "noisy") for d in days if value(k, d)]
    rows.append(("new", START, 5))
    found = forecast_weekly(spark.createDataFrame(rows, "key STRING, day DATE, value LONG"), START, 28).collect()
    assert len(found) == 3 * 28
    for r in found:
        expected = {"steady": pattern[r.day.weekday()], "growing": 500 + 10 * ((r.day - START).days // 7) + pattern[r.day.weekday()], "noisy": 100}[r.key]
        assert r.forecast == pytest.approx(expected, abs=15 if r.key == "noisy" else 1)


def test_demand_forecast_beats_last_week_and_sees_no_future(spark, medium, tmp_path):
    def forecast(folder):
        return retail.category_demand_forecast(spark, folder).toPandas().sort_values(["category", "day"]).reset_index(drop=True)

    found = forecast(medium)
    assert len(found) == 28 * found.category.nunique() and found.actual.sum() >= 2000
    assert (found.forecast - found.actual).abs().sum() <= 0.85 * (found.naive - found.actual).abs().sum()
    lines = spark.read.schema(SCHEMAS["receipt_lines"]).parquet(f"{medium}/receipt_lines.parquet")
    lines.where("event_ts < '2026-06-03'").write.parquet(f"{tmp_path}/receipt_lines.parquet")
    spark.read.parquet(f"{medium}/products.parquet").write.parquet(f"{tmp_path}/products.parquet")
    past = forecast(str(tmp_path))
    assert past.drop(columns="actual").equals(found.drop(columns="actual")) and (past.actual == 0).all()
