"""Monthly regressions against NumPy on the scores of the landed tables."""

from __future__ import annotations

import numpy as np
import pandas as pd
import pytest

from factorlens.plans import jobs

from .conftest import data_dir


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def folder(request):
    return data_dir(request.param)


def months(frame, value):
    """Per date: the returns and a table of one column per label, 0 where missing."""
    for date, rows in frame.groupby("date"):
        x = rows.pivot(index="symbol", columns="label", values=value)
        y = rows.groupby("symbol")["one_month_fwd"].first()
        yield date, x, y.loc[x.index]


def test_return_forecast(spark, folder):
    z = jobs.sector_zscores(spark, folder).toPandas()
    z["label"] = z["group"] + "|" + z["factor"]
    labels = sorted(z["label"].unique())
    expected, seen_x, seen_y = {}, [], []
    for date, x, y in months(z, "z_score"):
        x = x.reindex(columns=labels).astype(float).clip(-3, 3).fillna(0)
        if len(seen_x) >= 12:
            a, b = np.concatenate(seen_x), np.concatenate(seen_y)
            fit = np.linalg.solve(a.T @ a / len(a) + 0.1 * np.eye(a.shape[1]), a.T @ b / len(a))
            expected |= {(symbol, date): value for symbol, value in zip(x.index, x.to_numpy() @ fit, strict=True)}
        seen_x.append(x.to_numpy())
        seen_y.append((y - y.mean()).to_numpy())
    found = jobs.return_forecast(spark, folder).toPandas()
    now = found["date"] == jobs.factor_long_panel(spark, folder).agg({"date": "max"}).first()[0]
    assert now.any() and found[now]["one_month_fwd"].isna().all()
    known = {(row.symbol, row.date): row.forecast for row in found[~now].itertuples()}
    assert known.keys() == expected.keys()
    assert all(known[key] == pytest.approx(value, rel=1e-6, abs=1e-12) for key, value in expected.items())
    assert set(found[now]["symbol"]) == {row.symbol for row in jobs.current_alpha_ranking(spark, folder).collect()}


def test_group_premia(spark, folder):
    scores = jobs.walk_forward_group_scores(spark, folder).toPandas()
    weights = jobs.factor_weights(spark, folder).toPandas()
    dates = sorted(scores["date"].unique())
    before = dict(zip(dates[1:], dates, strict=False))
    weighted = set(zip(weights["date"], weights["sector"].fillna(""), strict=True))
    kept = [(before.get(d), s) in weighted for d, s in zip(scores["date"], scores["sector"].fillna(""), strict=True)]
    found = {group: [] for group in scores["group"].unique()}
    scores["label"] = scores["group"]
    for _, x, y in months(scores[kept], "z_score"):
        x = x.astype(float).fillna(0)
        x = x.loc[:, x.std() >= 1e-12]
        if x.empty or x.shape[1] == 0 or np.linalg.eigvalsh(np.atleast_2d(np.corrcoef(x.T)))[0] < 1e-6:
            continue
        fit = np.linalg.lstsq(np.column_stack([np.ones(len(x)), x]), y, rcond=None)[0]
        for group, value in zip(x.columns, fit[1:], strict=True):
            found[group].append(value)
    actual = jobs.group_premia(spark, folder).toPandas().set_index("group")
    assert set(actual.index) == set(found)
    for group, values in found.items():
        row = actual.loc[group]
        assert row.months == len(values)
        if len(values) >= 2:
            series = pd.Series(values)
            assert row.premium == pytest.approx(series.mean(), rel=1e-6)
            assert row.t_stat == pytest.approx(series.mean() / (series.std() / len(values) ** 0.5), rel=1e-6)
            assert row.positive_share == pytest.approx((series > 0).mean())
