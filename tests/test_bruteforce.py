"""The monthly panel and the scoring chain against a plain pandas implementation.

The pandas side takes the single-purpose jobs (each checked on its own elsewhere) and
composes them the slow, obvious way: one backward as-of merge per column, loops over
groups, explicit sorting.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
import pytest

from factorlens import catalog
from factorlens.plans import jobs
from factorlens.sources.feeds import Feeds

from .compare import assert_same_rows
from .conftest import data_dir

NOISE = 1e-12


def pdf(df) -> pd.DataFrame:
    out = df.toPandas()
    if "date" in out:
        out["date"] = pd.to_datetime(out["date"])
    return out


def carry(daily: pd.DataFrame, source: pd.DataFrame, col: str) -> pd.Series:
    """Latest non-null ``col`` of ``source`` dated on or before each daily row."""
    src = source[["symbol", "date", col]].dropna().sort_values("date")
    left = daily[["symbol", "date"]].reset_index().sort_values("date")
    merged = pd.merge_asof(left, src, on="date", by="symbol", direction="backward", allow_exact_matches=True)
    return merged.set_index("index")[col].reindex(daily.index)


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def folder(request):
    return request.param


@pytest.fixture(scope="module")
def expected_panel(spark, folder):
    sf = data_dir(folder)
    f = Feeds(spark, sf)
    quarantined = set(pdf(jobs.symbol_quarantine(spark, sf)).symbol)
    daily = pdf(f.clean_prices())
    daily = daily[~daily.symbol.isin(quarantined)].sort_values(["symbol", "date"]).reset_index(drop=True)
    sources = {
        "daily": [pdf(jobs.daily_price_factors(spark, sf)), pdf(jobs.price_yields(spark, sf)),
                  pdf(jobs.efficiency_ratios(spark, sf))],
        "feeds": [pdf(jobs.statement_measures(spark, sf)), pdf(jobs.key_metric_measures(spark, sf)),
                  pdf(jobs.estimate_measures(spark, sf)).rename(
                      columns={"long_term_growth": "growth_ltg", "long_term_sales_growth": "growth_predicted_sales_growth"}),
                  pdf(f.fundamentals("key_metrics")).rename(
                      columns={col: fac for fac, (feed, col) in catalog.RENAMED_COLUMNS.items() if feed == "key_metrics"}),
                  pdf(f.fundamentals("ratios")).rename(
                      columns={col: fac for fac, (feed, col) in catalog.RENAMED_COLUMNS.items() if feed == "ratios"})],
    }
    for col in catalog.FACTOR_COLUMNS:
        for group in sources.values():
            holder = [s for s in group if col in s.columns]
            if holder:
                daily[col] = carry(daily, holder[0], col)
                break
        else:
            raise AssertionError(f"no source for {col}")
    daily["month"] = daily.date.dt.to_period("M")
    last = daily.sort_values("date").groupby(["symbol", "month"]).tail(1).copy()
    last["date"] = (last.month + 1).dt.to_timestamp()
    return last[["date", "symbol", "adj_close", *catalog.FACTOR_COLUMNS]].reset_index(drop=True)


def test_panel_matches_pandas(spark, folder, expected_panel):
    got = pdf(jobs.stored_panel(spark, data_dir(folder)))[["date", "symbol", "adj_close", *catalog.FACTOR_COLUMNS]]
    assert_same_rows(got, expected_panel, rtol=1e-7)


def corr(x: pd.Series, y: pd.Series):
    ok = x.notna() & y.notna()
    x, y = x[ok], y[ok]
    if len(x) < 2 or x.std() < NOISE or y.std() < NOISE:
        return np.nan
    return float(((x - x.mean()) * (y - y.mean())).sum() / (len(x) - 1) / (x.std() * y.std()))


def weights(ic: pd.DataFrame, series: list[str], within: list[str]) -> pd.DataFrame:
    ic = ic.sort_values("date").copy()
    ic["trailing_ic"] = ic.groupby(series, dropna=False)["ic"].transform(
        lambda s: s.rolling(12, min_periods=12).apply(lambda w: w.mean() if np.isfinite(w).all() else np.nan, raw=True)
    )
    ic.loc[ic.trailing_ic.abs() < NOISE, "trailing_ic"] = 0.0
    ic["weight"] = ic.trailing_ic.abs() / ic.groupby(within, dropna=False).trailing_ic.transform(lambda s: s.abs().sum())
    ic["lvrb"] = np.sign(ic.trailing_ic).replace(0, np.nan)
    return ic.dropna(subset=["weight", "lvrb"])


def combine(scores, w, match, by):
    m = scores.merge(w[match + ["weight", "lvrb"]], on=match, how="left")
    m["term"] = m.weight * (m.lvrb * m.z_score).clip(-3, 3)
    first = m.groupby(by, dropna=False)[["name", "sector", "sub_sector", "one_month_fwd"]].first()
    out = m.groupby(by, dropna=False)["term"].sum(min_count=1).fillna(0.0).rename("z_score")
    return first.join(out).reset_index()


def standardised(spark, sf: str, panel: pd.DataFrame) -> pd.DataFrame:
    """Sector z-scores with a known return, up to the last month whose coverage did not fall."""
    panel = panel.sort_values(["symbol", "date"]).copy()
    panel["one_month_fwd"] = panel.groupby("symbol").adj_close.shift(-1) / panel.adj_close - 1
    long = panel.melt(["date", "symbol", "adj_close", "one_month_fwd"], list(catalog.FACTOR_COLUMNS), "key", "value")
    long = long.dropna(subset=["value"])
    counts = long[long.one_month_fwd.notna()].groupby("date").symbol.nunique()
    counts = counts.reindex(sorted(long.date.unique()), fill_value=0)
    ok = counts >= counts.shift(1)
    cutoff = counts.index[ok.to_numpy()].max() if ok.any() else None
    uni = pdf(jobs.latest_universe(spark, sf))
    long = long.merge(uni, on="symbol", how="left")
    labels = {c: catalog.split_label(c) for c in catalog.FACTOR_COLUMNS}
    long["group"] = long.key.map(lambda k: labels[k][0])
    long["factor"] = long.key.map(lambda k: labels[k][1])
    xs = ["date", "sector", "group", "factor"]
    g = long.groupby(xs, dropna=False).value
    mean, sd = g.transform("mean"), g.transform(lambda s: s.std(ddof=1))
    long["z_score"] = np.where(sd >= NOISE, (long.value - mean) / sd, np.nan)
    return long[long.one_month_fwd.notna() & ((cutoff is None) | (long.date <= cutoff))].copy()


@pytest.fixture(scope="module")
def expected_scores(spark, folder, expected_panel):
    z = standardised(spark, data_dir(folder), expected_panel)
    xs = ["date", "sector", "group", "factor"]
    fic = z.groupby(xs, dropna=False).apply(lambda d: corr(d.z_score, d.one_month_fwd), include_groups=False)
    fic = fic.rename("ic").reset_index()
    fw = weights(fic, ["sector", "group", "factor"], ["sector", "group", "date"])
    groups = combine(z, fw, ["sector", "group", "factor", "date"], ["symbol", "date", "group"])
    gic = groups.groupby(["date", "sector", "group"], dropna=False).apply(
        lambda d: corr(d.z_score, d.one_month_fwd), include_groups=False).rename("ic").reset_index()
    gw = weights(gic, ["sector", "group"], ["sector", "date"])
    alpha = combine(groups, gw, ["sector", "group", "date"], ["symbol", "date"])
    groups["factor"] = groups.group
    alpha["group"] = alpha["factor"] = "alpha"
    cols = ["symbol", "date", "factor", "group", "z_score", "name", "sector", "sub_sector", "one_month_fwd"]
    return pd.concat([z[cols], groups[cols], alpha[cols]], ignore_index=True)


def test_scores_match_pandas(spark, folder, expected_scores):
    got = pdf(jobs.complete_scores(spark, data_dir(folder)))
    assert_same_rows(got, expected_scores, rtol=1e-6, atol=1e-8)


@pytest.fixture(scope="module")
def expected_public_panel(spark, folder, expected_panel):
    """The panel with quarterly figures looked up among those filed by each day, one by one."""
    sf = data_dir(folder)
    f = Feeds(spark, sf)
    filed = pd.concat([
        pdf(f.raw(name)).groupby(["symbol", "date"]).filing_date.min().rename(name)
        for name in ("cash_flows", "balance_sheets", "income_statements")
    ], axis=1).apply(pd.to_datetime).max(axis=1).rename("filed").reset_index()
    prices = pdf(f.clean_prices())
    daily = prices[prices.symbol.isin(expected_panel.symbol)].sort_values(["symbol", "date"]).reset_index(drop=True)

    def latest_public(days: pd.DataFrame, source: pd.DataFrame, column: str) -> pd.Series:
        known = source[["symbol", "date", column]].dropna().merge(filed, on=["symbol", "date"]).sort_values("date")
        quarters = dict(list(known.groupby("symbol")))
        found = np.full(len(days), np.nan)
        for i, (symbol, day) in enumerate(zip(days.symbol, days.date, strict=True)):
            if symbol in quarters:
                rows = quarters[symbol]
                public = rows[column].to_numpy()[((rows.date <= day) & (rows.filed <= day)).to_numpy()]
                found[i] = public[-1] if len(public) else np.nan
        return pd.Series(found, days.index)

    key_metrics, ratios = pdf(f.fundamentals("key_metrics")), pdf(f.fundamentals("ratios"))
    statements, income = pdf(jobs.statement_measures(spark, sf)), pdf(f.fundamentals("income_statements"))
    quality = pdf(jobs.key_metric_measures(spark, sf))
    month = daily.date.dt.to_period("M")
    last = daily.groupby(["symbol", month]).tail(1).copy()
    values = {}
    for factor, (feed, column) in catalog.RENAMED_COLUMNS.items():
        values[factor] = latest_public(last, key_metrics if feed == "key_metrics" else ratios, column)
    for factor, column in catalog.YIELD_INPUTS.items():
        if column in key_metrics:
            values[factor] = latest_public(last, key_metrics, column) / last.adj_close
    for source, factors in ((statements, catalog.STATEMENT_FACTORS), (quality, catalog.QUALITY_FACTORS)):
        values |= {factor: latest_public(last, source, factor) for factor in factors}
    equity = latest_public(daily, statements, "total_stockholders_equity").replace(0, np.nan)
    cash = latest_public(daily, statements, "free_cash_flow")
    heads = carry(daily, pdf(f.employment()), "employee_count").astype(float).replace(0, np.nan)
    for factor, ratio in (
        ("efficiency_equity_turnover", latest_public(daily, income, "revenue") / equity),
        ("efficiency_cash_flow_employee", cash / heads),
    ):
        values[factor] = ratio.groupby(daily.symbol).ffill().loc[last.index]
    last = last.assign(**values, date=(month.loc[last.index] + 1).dt.to_timestamp())
    others = [c for c in expected_panel.columns if c not in values and c != "adj_close"]
    return last.merge(expected_panel[others], on=["symbol", "date"])[expected_panel.columns]


def test_public_panel_matches_pandas(spark, folder, expected_public_panel):
    got = pdf(jobs.public_panel(spark, data_dir(folder)))[list(expected_public_panel.columns)]
    assert_same_rows(got, expected_public_panel, rtol=1e-7)


def test_filing_lookahead_report(spark, folder, expected_panel, expected_public_panel):
    sf, keys = data_dir(folder), ["symbol", "date"]
    x, y = (p.set_index(keys)[list(catalog.FACTOR_COLUMNS)].sort_index() for p in (expected_panel, expected_public_panel))
    same = (x.isna() & y.isna()) | np.isclose(x, y, rtol=1e-9, atol=0)
    cors = [
        standardised(spark, sf, panel).groupby(["group", "factor"]).apply(
            lambda d: corr(d.z_score, d.one_month_fwd), include_groups=False)
        for panel in (expected_panel, expected_public_panel)
    ]
    labels = [catalog.split_label(c) for c in catalog.FACTOR_COLUMNS]
    expected = pd.DataFrame({
        "group": [group for group, _ in labels],
        "factor": [factor for _, factor in labels],
        "filled": x.notna().sum().to_numpy(),
        "filled_public": y.notna().sum().to_numpy(),
        "changed": (~same).sum().to_numpy(),
        "cor": [cors[0].get(label, np.nan) for label in labels],
        "cor_public": [cors[1].get(label, np.nan) for label in labels],
    })
    # market factors are not taken from filings
    expected.loc[expected.group == "Market", "changed"] = 0
    assert_same_rows(pdf(jobs.filing_lookahead_report(spark, sf)), expected)
