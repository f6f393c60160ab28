"""Per-symbol time-series operators on small hand-made series, and against plain loops."""

from __future__ import annotations

import datetime as dt
import math

import numpy as np
import pytest

from factorlens.operators import fundamentals as fm
from factorlens.operators import timeseries as ts

D0 = dt.date(2020, 1, 1)


def prices(spark, values, symbol="AAA", start=D0):
    rows = [(symbol, start + dt.timedelta(days=i), float(v) if v is not None else None) for i, v in enumerate(values)]
    return spark.createDataFrame(rows, "symbol string, date date, adj_close double")


def column(df, name):
    return [r[name] for r in df.orderBy("date").collect()]


def approx(values, expected, tol=1e-6):
    assert len(values) == len(expected)
    for v, e in zip(values, expected):
        if e is None:
            assert v is None, (values, expected)
        else:
            assert v is not None and abs(v - e) < tol, (values, expected)


def test_volatility_three_rows(spark):
    out = ts.price_volatility(prices(spark, [10, 12, 9, 11, 15]), n=3)
    approx(column(out, "market_1_y_volatility"), [None, None, 1.527525, 1.527525, 3.055050])


def test_momentum_spread_three_and_one(spark):
    out = ts.momentum_spread(prices(spark, [10, 12, 9, 11, 15]), long=3, short=1)
    approx(column(out, "market_lt_st_momentum"), [None, None, None, -0.122222, -0.113636])


def test_ulcer_index_three_rows(spark):
    out = ts.ulcer_index(prices(spark, [10, 12, 9, 11, 15]), n=3)
    approx(column(out, "market_lt_ulcer_index"), [None, None, 2.886751, 1.666667, 0.0])


def test_wilder_rsi_three_rows(spark):
    out = ts.wilder_rsi(prices(spark, [10, 11, 10, 12, 11, 13]), short=3, long=4)
    approx(column(out, "rsi_3"), [None, None, None, 75.0, 54.545455, 75.0])


def wilder_loop(p, n):
    """Wilder's RSI by its textbook recursion."""
    out = [None] * len(p)
    c = np.diff(p)
    if len(c) < n:
        return out
    up = np.mean(np.maximum(c[:n], 0))
    dn = np.mean(np.maximum(-c[:n], 0))
    for j in range(n, len(c) + 1):
        if j > n:
            up += (max(c[j - 1], 0) - up) / n
            dn += (max(-c[j - 1], 0) - dn) / n
        out[j] = 100 * up / (up + dn) if up + dn > 0 else None
    return out


def test_wilder_rsi_matches_recursion(spark):
    rng = np.random.default_rng(3)
    p = 100 * np.exp(np.cumsum(rng.normal(0, 0.02, 900)))
    out = ts.wilder_rsi(prices(spark, p), short=14, long=84)
    approx(column(out, "rsi_14"), wilder_loop(p, 14), tol=1e-8)
    approx(column(out, "rsi_84"), wilder_loop(p, 84), tol=1e-8)


def test_up_down_beta_worked_window(spark):
    market_r = [0.01, 0.02, 0.0, -0.01, -0.03]
    stock_r = [0.02, 0.01, -0.01, -0.02, 0.01]
    p, m = [100.0], [1000.0]
    for a, b in zip(stock_r, market_r):
        p.append(p[-1] * (1 + a))
        m.append(m[-1] * (1 + b))
    market = spark.createDataFrame(
        [(D0 + dt.timedelta(days=i), v) for i, v in enumerate(m)], "date date, adj_close double"
    )
    out = ts.up_down_beta(prices(spark, p), market, n=5)
    assert abs(column(out, "market_up_down_beta")[-1] - 1.440368) < 1e-6


def beta_loop(ret, mret, n):
    out = [None] * len(ret)
    for i in range(n - 1, len(ret)):
        r, m = ret[i - n + 1 : i + 1], mret[i - n + 1 : i + 1]

        def corr(mask):
            x = np.array([a for a, b, k in zip(r, m, mask) if k and a is not None and b is not None])
            y = np.array([b for a, b, k in zip(r, m, mask) if k and a is not None and b is not None])
            if len(x) < 2 or x.std(ddof=1) < 1e-12 or y.std(ddof=1) < 1e-12:
                return None
            return float(np.corrcoef(x, y)[0, 1])

        up = corr([b is not None and b >= 0 for b in m])
        dn = corr([b is not None and b <= 0 for b in m])
        out[i] = None if up is None or dn is None else up - dn
    return out


def test_up_down_beta_matches_loop_with_gaps(spark):
    rng = np.random.default_rng(5)
    k = 400
    p = 50 * np.exp(np.cumsum(rng.normal(0, 0.02, k)))
    m = 1000 * np.exp(np.cumsum(rng.normal(0, 0.01, k)))
    m_rows = [(D0 + dt.timedelta(days=i), float(v)) for i, v in enumerate(m) if i % 17 != 5]
    market = spark.createDataFrame(m_rows, "date date, adj_close double")
    out = column(ts.up_down_beta(prices(spark, p), market, n=60), "market_up_down_beta")
    known = {d: v for d, v in m_rows}
    mc = [known.get(D0 + dt.timedelta(days=i)) for i in range(k)]
    ret = [None] + [p[i] / p[i - 1] - 1 for i in range(1, k)]
    mret = [None] + [
        (mc[i] / mc[i - 1] - 1) if mc[i] is not None and mc[i - 1] is not None else None for i in range(1, k)
    ]
    approx(out, beta_loop(ret, mret, 60), tol=1e-8)


def test_daily_price_factors_agree_with_single_operators(spark):
    rng = np.random.default_rng(11)
    p = 20 * np.exp(np.cumsum(rng.normal(0, 0.02, 700)))
    clean = prices(spark, p)
    market = spark.createDataFrame(
        [(D0 + dt.timedelta(days=i), float(1000 + i)) for i in range(700)], "date date, adj_close double"
    )
    allf = ts.daily_price_factors(clean, market).orderBy("date").collect()
    vol = column(ts.price_volatility(clean), "market_1_y_volatility")
    rsi = column(ts.wilder_rsi(clean), "market_lt_st_rsi")
    approx([r.market_1_y_volatility for r in allf], vol, tol=1e-9)
    approx([r.market_lt_st_rsi for r in allf], rsi, tol=1e-9)
    assert allf[335].market_1_y_volatility is not None and allf[334].market_1_y_volatility is None


def test_month_end_labels(spark):
    days = [dt.date(2020, 1, 1), dt.date(2020, 1, 31), dt.date(2020, 12, 31), dt.date(2021, 3, 1)]
    rows = [("AAA", d, float(i + 1)) for i, d in enumerate(days)]
    df = spark.createDataFrame(rows, "symbol string, date date, adj_close double")
    out = ts.month_end_prices(df).orderBy("date").collect()
    assert [(r.date, r.adj_close) for r in out] == [
        (dt.date(2020, 2, 1), 2.0),
        (dt.date(2021, 1, 1), 3.0),
        (dt.date(2021, 4, 1), 4.0),
    ]


def test_forward_return_skips_gaps_and_ends_null(spark):
    rows = [("AAA", dt.date(2020, 2, 1), 10.0), ("AAA", dt.date(2020, 5, 1), 12.0), ("AAA", dt.date(2020, 6, 1), 0.0)]
    df = spark.createDataFrame(rows, "symbol string, date date, adj_close double")
    out = [r.one_month_fwd for r in ts.forward_returns(df).orderBy("date").collect()]
    assert out[0] == pytest.approx(0.2) and out[1] == pytest.approx(-1.0) and out[2] is None


def test_ttm_eps_needs_four_known_values(spark):
    rows = [("AAA", D0 + dt.timedelta(days=90 * i), v) for i, v in enumerate([1.0, 2.0, 3.0, 4.0, None, 6.0])]
    df = spark.createDataFrame(rows, "symbol string, date date, eps double")
    assert column(fm.ttm_eps(df), "ttm_eps") == [None, None, None, 10.0, None, None]


def test_rsi_rejects_one_row_window(spark):
    with pytest.raises(ValueError):
        ts.wilder_rsi(prices(spark, [1, 2, 3]), short=1)


def test_constant_prices_have_zero_volatility(spark):
    out = column(ts.price_volatility(prices(spark, [7.0] * 6), n=3), "market_1_y_volatility")
    assert out[:2] == [None, None] and all(math.isclose(v, 0.0, abs_tol=1e-7) for v in out[2:])


def test_wilder_rsi_has_no_length_limit(spark):
    rng = np.random.default_rng(4)
    steps = rng.normal(0, 1, 20_000)
    steps[11_000:14_000] = 0  # a long flat stretch
    p = 1000 + np.cumsum(steps)
    out = ts.wilder_rsi(prices(spark, p, start=dt.date(1950, 1, 1)), short=14, long=84)
    approx(column(out, "rsi_14"), wilder_loop(p, 14), tol=1e-6)
    approx(column(out, "rsi_84"), wilder_loop(p, 84), tol=1e-6)


def test_up_down_beta_recovers_from_an_extreme_price(spark):
    rng = np.random.default_rng(5)
    p, m = (50 * np.exp(np.cumsum(rng.normal(0, 0.01, 200))) for _ in range(2))
    p[40] = 0.00005
    market = prices(spark, m).select("date", "adj_close")
    found = column(ts.up_down_beta(prices(spark, p), market, n=30), "market_up_down_beta")
    r, q = np.diff(p) / p[:-1], np.diff(m) / m[:-1]
    expected = []
    for end in range(75, 200):
        a, b = r[end - 30 : end], q[end - 30 : end]
        expected.append(np.corrcoef(a[b >= 0], b[b >= 0])[0, 1] - np.corrcoef(a[b <= 0], b[b <= 0])[0, 1])
    approx(found[75:], expected, tol=1e-9)


def test_volatility_recovers_from_extreme_prices(spark):
    rng = np.random.default_rng(6)
    p = np.concatenate([1e7 * np.exp(-np.arange(300) / 20), 5 * np.exp(np.cumsum(rng.normal(0, 0.01, 900)))])
    market = prices(spark, p[::-1]).select("date", "adj_close")
    expected = [p[end - 336 : end].std(ddof=1) for end in range(700, 1201)]
    alone = column(ts.price_volatility(prices(spark, p)), "market_1_y_volatility")
    together = column(ts.daily_price_factors(prices(spark, p), market), "market_1_y_volatility")
    approx(alone[699:], expected, tol=1e-12)
    approx(together[699:], expected, tol=1e-12)


def test_factors_agree_at_every_place_in_a_block(spark):
    """Windows longer than the shared blocks end at every distance from a block's start."""
    rng = np.random.default_rng(7)
    p = 20 * np.exp(np.cumsum(rng.normal(0, 0.02, 1100)))
    m = 1000 * np.exp(np.cumsum(rng.normal(0, 0.01, 1100)))
    market = prices(spark, m).select("date", "adj_close")
    found = ts.daily_price_factors(prices(spark, p), market)
    ulcer = [None] * 299 + [math.sqrt(100 * (1 - p[i] / p[i - 299 : i + 1].max()) / 300) for i in range(299, 1100)]
    approx(column(found, "market_lt_ulcer_index"), ulcer, tol=1e-9)
    approx(column(found, "market_1_y_volatility")[335:], [p[i - 335 : i + 1].std(ddof=1) for i in range(335, 1100)], tol=1e-9)
    short, long = wilder_loop(p, 84), wilder_loop(p, 336)
    approx(column(found, "market_lt_st_rsi")[336:], [a - b for a, b in zip(short[336:], long[336:])], tol=1e-9)
    approx(column(found, "market_up_down_beta"), column(ts.up_down_beta(prices(spark, p), market), "market_up_down_beta"), tol=1e-9)
