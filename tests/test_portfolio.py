"""Least-variance mixes, held against the bound that convexity puts on any other mix."""

import datetime as dt
import os
import tempfile

import numpy as np
import pytest
from pyspark.sql import functions as F

from quarry.operators import portfolio
from quarry.plans.market import minimum_variance_portfolio, minute_bars, valid_ticks


def assert_near_least(cov, weights):
    """No mix has a variance below 2 * (least slope) - (own variance)."""
    slope = cov @ weights
    variance = weights @ slope
    assert (weights >= 0).all() and weights.sum() == pytest.approx(1, abs=1e-9)
    assert variance <= 1.001 * max(2 * slope.min() - variance, 0) + 1e-13


def test_two_series_have_a_known_mix():
    assert portfolio.least_variance_weights(np.diag([1.0, 3.0])) == pytest.approx([0.75, 0.25], abs=1e-3)
    assert portfolio.least_variance_weights(np.array([[1.0, 2.0], [2.0, 9.0]])).tolist() == [1, 0]


def test_series_outside_the_first_set_are_found(spark, monkeypatch):
    rng = np.random.default_rng(3)
    market = rng.normal(size=(300, 1))
    # The calmest series move together, so that others are needed to lower the risk.
    values = market * np.linspace(1, -0.5, 30) + rng.normal(size=(300, 30)) * np.linspace(0.2, 2, 30)
    values[rng.random(values.shape) < 0.3] = 0
    rows = [(f"s{j:02d}", i // 100, i, float(values[i, j])) for i in range(300) for j in range(30) if values[i, j]]
    returns = spark.createDataFrame(rows, "key string, day int, at int, r double")
    monkeypatch.setattr(portfolio, "ENTRANTS", 6)
    found = portfolio.minimum_variance(returns, returns.select("key").distinct(), 300).orderBy("key").collect()
    assert len(found) == 30
    assert_near_least(np.cov(values.T, bias=True), np.array([r.weight for r in found]))


def test_portfolio_of_traded_symbols(spark, medium):
    bars = minute_bars(valid_ticks(spark, medium)).toPandas()
    prices = bars.pivot(index="minute", columns="symbol", values="close").sort_index()
    day, traded = prices.index.date, prices.notna()
    early = day < day.max()
    steady = traded[early].groupby(day[early]).any().all()
    returns = prices.ffill().pct_change(fill_method=None).fillna(0)[steady.index[steady]]
    found = minimum_variance_portfolio(spark, medium).toPandas().set_index("symbol").loc[returns.columns]
    assert len(found) == steady.sum() > 0
    assert_near_least(np.cov(returns[early].T, bias=True).reshape(len(found), -1), found["weight"].to_numpy())
    late = returns[~early].to_numpy()
    assert found["test_variance"].to_numpy() == pytest.approx((late @ found["weight"].to_numpy()).var(), rel=1e-9)
    assert found["equal_variance"].to_numpy() == pytest.approx(late.mean(axis=1).var(), rel=1e-9)

    # Other prices on the last day change the tested risk, never a weight.
    root = tempfile.mkdtemp(prefix="quarry-quotes-")
    last = F.to_date("ts") == F.lit(day.max())
    spark.read.parquet(f"{medium}/quotes.parquet").withColumn(
        "price", F.when(last, F.col("price") * (1 + F.col("quote_id") % 7 / 100)).otherwise(F.col("price"))).write.parquet(os.path.join(root, "quotes.parquet"))
    changed = minimum_variance_portfolio(spark, root).toPandas().set_index("symbol").loc[returns.columns]
    assert np.allclose(changed["weight"], found["weight"], rtol=0, atol=1e-12)
    assert changed["test_variance"].iloc[0] != found["test_variance"].iloc[0]


def test_a_single_day_gives_no_portfolio(spark):
    when = dt.datetime(2026, 3, 2, 10, 0)
    rows = [(i, "ABCD", when + dt.timedelta(minutes=i), 10.0 + i, 5, "X", when) for i in range(5)]
    root = tempfile.mkdtemp(prefix="quarry-quotes-")
    schema = "quote_id long, symbol string, ts timestamp_ntz, price double, size long, venue string, received_at timestamp_ntz"
    quotes = spark.createDataFrame(rows, schema)
    quotes.write.parquet(os.path.join(root, "quotes.parquet"))
    assert minimum_variance_portfolio(spark, root).count() == 0
    empty = tempfile.mkdtemp(prefix="quarry-quotes-")
    quotes.limit(0).write.parquet(os.path.join(empty, "quotes.parquet"))
    assert minimum_variance_portfolio(spark, empty).count() == 0


def test_covariances_grow_by_the_new_series_alone(spark):
    rng = np.random.default_rng(3)
    values = rng.normal(size=(5, 12))
    rows = [(f"s{i}", at // 6, at, float(values[i, at])) for i in range(5) for at in range(12)]
    returns = spark.createDataFrame(rows, "key string, day int, at int, r double")
    means = {f"s{i}": float(values[i].mean()) for i in range(5)}
    # Made-up covariances of the first two series: they have to be taken over, not summed up again.
    known = np.array([[7.0, 1.0], [1.0, 8.0]])
    expected = np.cov(values, bias=True)
    expected[:2, :2] = known
    assert np.allclose(portfolio._covariances(returns, means, 12, known), expected)
