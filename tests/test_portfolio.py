"""Portfolios of least risk against the conditions that hold at the minimum."""

from __future__ import annotations

import datetime as dt

import numpy as np
import pytest

from factorlens.operators.portfolio import minimum_risk_weights, return_vectors
from factorlens.plans import jobs

from .conftest import data_dir


def weights(spark, returns: np.ndarray, **options):
    """Weights of the stocks whose returns are the rows, by row number."""
    rows = [(str(i), len(r), [float(v) for v in r]) for i, r in enumerate(returns)]
    stocks = spark.createDataFrame(rows, "symbol string, known long, returns array<double>")
    found = {int(r.symbol): r for r in minimum_risk_weights(stocks, **options).collect()}
    return np.array([found[i].weight if i in found else np.nan for i in range(len(returns))]), found


def assert_least_risk(returns: np.ndarray, w: np.ndarray):
    matrix = np.atleast_2d(np.cov(returns))
    matrix = 0.9 * matrix + 0.1 * np.diag(np.diag(matrix))
    assert (w >= 0).all() and w.sum() == pytest.approx(1, abs=1e-9)
    assert (matrix @ w >= 0.999 * (w @ matrix @ w)).all()


@pytest.mark.parametrize("stocks", [1, 2, 40, 600])
def test_weights_are_at_the_minimum(spark, stocks):
    random = np.random.default_rng(stocks)
    market = random.normal(0, 0.01, 255)
    # some stocks move against the market, and their deviations differ a thousandfold
    returns = random.normal(0.8, 0.6, (stocks, 1)) * market + random.normal(0, 0.02, (stocks, 255))
    returns *= 10 ** random.uniform(-2, 1, (stocks, 1))
    w, found = weights(spark, returns)
    assert_least_risk(returns, w)
    assert found[0].daily_sd == pytest.approx(returns[0].std(ddof=1), rel=1e-9)


def test_uncorrelated_and_equal_stocks(spark):
    days = np.arange(256)
    calm, wild = (-1.0) ** days, 2 * (-1.0) ** (days // 2)
    assert weights(spark, np.array([calm, wild]))[0] == pytest.approx([0.8, 0.2])
    assert weights(spark, np.array([calm, calm, calm]))[0] == pytest.approx([1 / 3] * 3)
    # nothing can be said of stocks that don't move or are hardly known
    w, found = weights(spark, np.array([calm, 0 * calm]))
    assert w[0] == 1 and 1 not in found
    assert not weights(spark, np.array([calm]), least_known=300)[1]


def test_return_vectors(spark):
    def day(i: int) -> dt.date:
        return dt.date(2026, 1, 1) + dt.timedelta(i)

    market = spark.createDataFrame([(day(i),) for i in range(6)], "date date")
    returns = [("a", day(i), i / 10) for i in range(5)] + [("b", day(5), None), ("b", day(4), 0.5), ("c", day(5), 1.0)]
    returns = spark.createDataFrame(returns, "symbol string, date date, ret double")
    stocks = spark.createDataFrame([("a", 1), ("b", 2), ("d", 3)], "symbol string, rank int")
    found = {r.symbol: (r.rank, r.known, r.returns) for r in return_vectors(returns, market, stocks, 4).collect()}
    assert found == {"a": (1, 3, [0.2, 0.3, 0.4, 0.0]), "b": (2, 1, [0.0, 0.0, 0.5, 0.0])}


def test_ranked_stocks(spark):
    folder = data_dir("sf0.01")
    ranking = jobs.current_alpha_ranking(spark, folder).select("symbol", "quintile")
    market, daily = jobs.market_index_cache(spark, folder), jobs.daily_returns(spark, folder)
    rows = minimum_risk_weights(return_vectors(daily, market, ranking)).toPandas().set_index("symbol")
    dates = sorted(r.date for r in market.select("date").collect())[-255:]
    returns = daily.toPandas().pivot(index="symbol", columns="date", values="ret").reindex(columns=dates)
    known = returns.index[returns.notna().sum(axis=1) >= 230]
    assert len(rows) > 1 and set(rows.index) == set(known) & {r.symbol for r in ranking.collect()}
    returns = returns.loc[rows.index].fillna(0).to_numpy(float)
    assert rows.daily_sd.to_numpy() == pytest.approx(returns.std(axis=1, ddof=1), rel=1e-9)
    assert_least_risk(returns, rows.weight.to_numpy())
    # the job holds the best fifth only
    bought = {r.symbol for r in jobs.minimum_risk_weights(spark, folder).collect()}
    assert bought == set(known) & {r.symbol for r in ranking.where("quintile = 5").collect()}
