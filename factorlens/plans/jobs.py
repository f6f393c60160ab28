"""Runnable jobs over a folder of landed tables, one per report or table.

Each job takes a Spark session and the folder holding ``<table>.parquet`` files and
returns a DataFrame.  Run parameters (the run clock ``now``, the calendar day ``today``,
report start dates, seeds) are keyword arguments; their defaults describe the landed
snapshot the tables were delivered with.

Jobs that need the factor panel or the score table build them once per session and state of
the folder's tables, and keep them as written tables in the shared checkpoint folder, as a scheduled pipeline would
keep its stored panel and scores; :func:`clear_reuse` drops that reuse.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from .. import schemas
from ..operators import cross_section as xs
from ..operators import events as ev
from ..operators import fundamentals as fm
from ..operators import portfolio as pf
from ..operators import reports as rp
from ..operators import timeseries as ts
from ..operators import universe as uv
from ..operators.deliveries import delivery_restatements as _restatements
from ..sources import store
from ..sources.feeds import Feeds, finite_doubles, table_path
from . import panel as pn
from . import walk_forward as wf
from .scoring import Scoring, score, standardised

UTC = dt.timezone.utc
# The run clock and calendar day of the landed snapshot.
NOW = dt.datetime(2027, 1, 8, 12, 0, tzinfo=UTC)
TODAY = dt.date(2027, 1, 8)
FROM_DATE = dt.date(2020, 1, 1)

_reuse: dict[tuple, object] = {}


def clear_reuse() -> None:
    """Forget the panels and score tables kept for reuse in this process."""
    _reuse.clear()


def _key(spark: SparkSession, what: str, sf_dir: str, *parts) -> tuple:
    """The key of a reused result.  It holds the state of the folder's tables; what was
    built from an earlier state is forgotten."""
    session, state = spark.sparkContext.applicationId, store.folder_state(spark, sf_dir)
    for old in [k for k in _reuse if k[:2] == (session, sf_dir) and k[2] != state]:
        del _reuse[old]
    return (session, sf_dir, state, what, *parts)


def feeds(spark: SparkSession, sf_dir: str) -> Feeds:
    """The folder's feeds, one reader per session, so jobs of one session share the same
    analysed DataFrames instead of planning every scan and cleaning step again."""
    k = _key(spark, "feeds", sf_dir)
    if k not in _reuse:
        _reuse[k] = Feeds(spark, sf_dir)
    return _reuse[k]


def stored_panel(spark: SparkSession, sf_dir: str, now: dt.datetime = NOW) -> DataFrame:
    """The monthly panel of the folder's feeds stamped ``now``, checkpointed once."""
    k = _key(spark, "panel", sf_dir, now)
    if k not in _reuse:
        _reuse[k] = store.cut_lineage(pn.monthly_factor_panel(feeds(spark, sf_dir), now), "panel")
    return _reuse[k]


def public_panel(spark: SparkSession, sf_dir: str, now: dt.datetime = NOW) -> DataFrame:
    """The monthly panel with only what was public on each date, stored as a table of its own."""
    k = _key(spark, "public panel", sf_dir, now)
    if k not in _reuse:
        f = feeds(spark, sf_dir)
        panel = pn.monthly_factor_panel(f, now, published=pn.publication_dates(f))
        _reuse[k] = store.cut_lineage(panel, "public-panel")
    return _reuse[k]


def scoring(spark: SparkSession, sf_dir: str, now: dt.datetime = NOW) -> Scoring:
    """The scoring run over the stored panel and the member history, built once."""
    k = _key(spark, "scoring", sf_dir, now)
    if k not in _reuse:
        s = score(stored_panel(spark, sf_dir, now), feeds(spark, sf_dir).members())
        s.scores = store.cut_lineage(s.scores, "scores")
        _reuse[k] = s
    return _reuse[k]


def _quintiled(spark: SparkSession, sf_dir: str) -> DataFrame:
    k = _key(spark, "quintiles", sf_dir)
    if k not in _reuse:
        scores = scoring(spark, sf_dir).scores.drop("name", "sub_sector")  # no report on quintiles names companies
        _reuse[k] = store.cut_lineage(rp.score_quintiles(scores), "quintiles")
    return _reuse[k]


def _walk_forward(spark: SparkSession, sf_dir: str) -> wf.WalkForward:
    k = _key(spark, "walk-forward", sf_dir)
    if k not in _reuse:
        s = scoring(spark, sf_dir)
        _reuse[k] = wf.walk_forward(s.zscores, s.factor_weights)
    return _reuse[k]


# Prices and market factors ---------------------------------------------------------


def latest_price_deliveries(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Each symbol's most recent full-history delivery as one daily series."""
    return feeds(spark, sf_dir).prices()


def daily_returns(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Daily close aligned with the index close, with simple returns of both."""
    f = feeds(spark, sf_dir)
    return ts.daily_returns(f.clean_prices(), f.market())


def up_down_beta(spark: SparkSession, sf_dir: str) -> DataFrame:
    f = feeds(spark, sf_dir)
    return ts.up_down_beta(f.clean_prices(), f.market())


def wilder_rsi(spark: SparkSession, sf_dir: str) -> DataFrame:
    return ts.wilder_rsi(feeds(spark, sf_dir).clean_prices())


def price_volatility(spark: SparkSession, sf_dir: str) -> DataFrame:
    return ts.price_volatility(feeds(spark, sf_dir).clean_prices())


def momentum_spread(spark: SparkSession, sf_dir: str) -> DataFrame:
    return ts.momentum_spread(feeds(spark, sf_dir).clean_prices())


def ulcer_index(spark: SparkSession, sf_dir: str) -> DataFrame:
    return ts.ulcer_index(feeds(spark, sf_dir).clean_prices())


def daily_price_factors(spark: SparkSession, sf_dir: str) -> DataFrame:
    f = feeds(spark, sf_dir)
    return ts.daily_price_factors(f.clean_prices(), f.market())


def market_model_factors(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Each stock's market intercept, slope and residual measures at every month end."""
    f = feeds(spark, sf_dir)
    return ts.market_model_factors(f.clean_prices(), f.market())


def month_end_prices(spark: SparkSession, sf_dir: str) -> DataFrame:
    return ts.month_end_prices(feeds(spark, sf_dir).clean_prices())


def monthly_forward_returns(spark: SparkSession, sf_dir: str) -> DataFrame:
    return ts.forward_returns(ts.month_end_prices(feeds(spark, sf_dir).clean_prices()))


def delivery_restatements(spark: SparkSession, sf_dir: str) -> DataFrame:
    return _restatements(feeds(spark, sf_dir).raw("price_history"))


def data_age_report(spark: SparkSession, sf_dir: str, now: dt.datetime = NOW) -> DataFrame:
    return uv.data_age(feeds(spark, sf_dir).raw("price_history"), now)


def stale_symbols(spark: SparkSession, sf_dir: str, today: dt.date = TODAY, days: int = 5) -> DataFrame:
    f = feeds(spark, sf_dir)
    return uv.stale_symbols(f.members(), f.raw("price_history"), today, days)


def market_index_cache(spark: SparkSession, sf_dir: str, today: dt.date = TODAY) -> DataFrame:
    """The index from its stored copy; a copy collected before ``today`` needs a fetch."""
    return store.market_index_cache(spark, table_path(sf_dir, "index_levels"), today)


def benchmark_curve(spark: SparkSession, sf_dir: str, from_date: dt.date = FROM_DATE, n: int = 20) -> DataFrame:
    return rp.benchmark_curve(market_index_cache(spark, sf_dir), from_date, n)


# Fundamentals ---------------------------------------------------------------------


def estimate_measures(spark: SparkSession, sf_dir: str) -> DataFrame:
    return fm.estimate_measures(feeds(spark, sf_dir).fundamentals("analyst_estimates"))


def ttm_eps(spark: SparkSession, sf_dir: str) -> DataFrame:
    return fm.ttm_eps(feeds(spark, sf_dir).fundamentals("earnings_reports"))


def key_metric_measures(spark: SparkSession, sf_dir: str) -> DataFrame:
    return fm.key_metric_measures(feeds(spark, sf_dir).fundamentals("key_metrics"))


def statement_measures(spark: SparkSession, sf_dir: str) -> DataFrame:
    return pn.statement_frame(feeds(spark, sf_dir))


def employment_feed(spark: SparkSession, sf_dir: str) -> DataFrame:
    return feeds(spark, sf_dir).employment()


def asof_fundamentals(spark: SparkSession, sf_dir: str) -> DataFrame:
    f = feeds(spark, sf_dir)
    return pn.asof_key_metrics(f, f.clean_prices())


def price_yields(spark: SparkSession, sf_dir: str) -> DataFrame:
    f = feeds(spark, sf_dir)
    return pn.price_yields(f, f.clean_prices())


def efficiency_ratios(spark: SparkSession, sf_dir: str) -> DataFrame:
    f = feeds(spark, sf_dir)
    return pn.efficiency_ratios(f, f.clean_prices())


def piotroski_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    f = feeds(spark, sf_dir)
    return fm.piotroski_scores(*[f.fundamentals(n) for n in ("income_statements", "cash_flows", "balance_sheets")])


def earnings_surprise_drift(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Returns against the market after companies beat or missed their estimated earnings."""
    f = feeds(spark, sf_dir)
    reports = finite_doubles(f.raw("earnings_reports"))
    return ev.surprise_drift(ev.surprises(reports, f.clean_prices(), f.market()))


# Members and quarantine -----------------------------------------------------------


def latest_universe(spark: SparkSession, sf_dir: str) -> DataFrame:
    return uv.latest_universe(feeds(spark, sf_dir).members())


def daily_latest_members(spark: SparkSession, sf_dir: str) -> DataFrame:
    return uv.daily_latest_members(feeds(spark, sf_dir).members())


def member_sector_pairs(spark: SparkSession, sf_dir: str) -> DataFrame:
    return uv.member_sector_pairs(feeds(spark, sf_dir).members())


def member_periods(spark: SparkSession, sf_dir: str) -> DataFrame:
    """From when to when each symbol was listed under which company and sector."""
    return uv.member_periods(feeds(spark, sf_dir).members())


def symbol_quarantine(spark: SparkSession, sf_dir: str) -> DataFrame:
    return pn.quarantine(feeds(spark, sf_dir))


# Panel and scores -----------------------------------------------------------------


def monthly_factor_panel(spark: SparkSession, sf_dir: str, now: dt.datetime = NOW) -> DataFrame:
    return pn.monthly_factor_panel(feeds(spark, sf_dir), now)


def factor_coverage_by_month(spark: SparkSession, sf_dir: str) -> DataFrame:
    return rp.factor_coverage_by_month(stored_panel(spark, sf_dir))


def factor_long_panel(spark: SparkSession, sf_dir: str) -> DataFrame:
    long = xs.factor_long_panel(stored_panel(spark, sf_dir))
    return long.select("date", "symbol", "adj_close", "one_month_fwd", "key", "value")


def coverage_cutoff(spark: SparkSession, sf_dir: str) -> DataFrame:
    return scoring(spark, sf_dir).coverage


def approx_coverage_counts(spark: SparkSession, sf_dir: str) -> DataFrame:
    return rp.approx_coverage_counts(scoring(spark, sf_dir).long)


def sector_zscores(spark: SparkSession, sf_dir: str) -> DataFrame:
    return scoring(spark, sf_dir).zscores


def approx_quintile_breaks(spark: SparkSession, sf_dir: str) -> DataFrame:
    return rp.approx_quintile_breaks(scoring(spark, sf_dir).zscores)


def factor_ic_by_sector(spark: SparkSession, sf_dir: str) -> DataFrame:
    return scoring(spark, sf_dir).factor_ic.select("date", "sector", "group", "factor", "ic")


def factor_weights(spark: SparkSession, sf_dir: str) -> DataFrame:
    return scoring(spark, sf_dir).factor_weights


def group_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    g = scoring(spark, sf_dir).group_scores
    return g.select("symbol", "name", "sector", "sub_sector", "date", "group", "factor", "z_score")


def group_weights(spark: SparkSession, sf_dir: str) -> DataFrame:
    return scoring(spark, sf_dir).group_weights


def alpha_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    a = scoring(spark, sf_dir).alpha
    return a.select("symbol", "name", "sector", "sub_sector", "date", "group", "factor", "z_score")


def complete_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    return scoring(spark, sf_dir).scores


def factor_pair_correlations(spark: SparkSession, sf_dir: str) -> DataFrame:
    return rp.factor_pair_correlations(scoring(spark, sf_dir).zscores)


def walk_forward_group_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Group scores with the factor weights of the month before."""
    return _walk_forward(spark, sf_dir).group_scores.select("symbol", "sector", "date", "group", "z_score", "one_month_fwd")


def walk_forward_group_weights(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The group weights that follow from those scores."""
    return _walk_forward(spark, sf_dir).group_weights


def walk_forward_backtest(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Monthly returns of the top alpha quintile when only earlier months set the weights."""
    return wf.backtest(_walk_forward(spark, sf_dir))


def current_alpha_ranking(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every stock scored for the latest month, whose returns are not known yet."""
    s, universe = scoring(spark, sf_dir), uv.latest_universe(feeds(spark, sf_dir).members())
    return wf.current_ranking(s.long, universe, _walk_forward(spark, sf_dir))


def minimum_risk_weights(spark: SparkSession, sf_dir: str) -> DataFrame:
    """How much of each stock on the current buy list to hold for the least risk."""
    ranking = current_alpha_ranking(spark, sf_dir).where("quintile = 5").select("symbol", "name", "sector", "alpha")
    market = market_index_cache(spark, sf_dir)
    stocks = pf.return_vectors(daily_returns(spark, sf_dir), market, ranking)
    return pf.minimum_risk_weights(stocks).select("symbol", "name", "sector", "alpha", "daily_sd", "weight")


def group_premia(spark: SparkSession, sf_dir: str) -> DataFrame:
    """What each score group adds to monthly returns with the other groups held equal."""
    return wf.group_premia(_walk_forward(spark, sf_dir))


def return_forecast(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every stock's return of the month ahead, forecast from what earlier months taught."""
    s, universe = scoring(spark, sf_dir), uv.latest_universe(feeds(spark, sf_dir).members())
    return wf.return_forecast(s.zscores, wf.latest_zscores(s.long, universe))


# Panels stored by older installations ----------------------------------------------


def stored_panel_import(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The typed table of all stored versions.  Rows with unreadable dates or times go to a
    table of their own beside it."""
    k = _key(spark, "imported panel", sf_dir)
    if k not in _reuse:
        path, aside = (store.scratch_path(spark, label) for label in ("imported-panel", "unreadable-panel-rows"))
        store.import_text_panel(spark, table_path(sf_dir, "stored_panels"), path, aside)
        _reuse[k] = store.read_stored(spark, path, schemas.PANEL)
    return _reuse[k]


def monthly_factor_panel_long_history(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Long form of each symbol's newest stored version, with the next month's return."""
    long = xs.factor_long_panel(stored_panel_import(spark, sf_dir))
    return long.select("date", "symbol", "adj_close", "one_month_fwd", "key", "value")


def company_panel(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Stored panel rows under each company name and sector that their symbol was listed with."""
    return uv.join_meta(feeds(spark, sf_dir).members(), uv.latest_daily_version(stored_panel_import(spark, sf_dir)))


# Reports --------------------------------------------------------------------------


def score_quintiles(spark: SparkSession, sf_dir: str) -> DataFrame:
    return _quintiled(spark, sf_dir).select("symbol", "date", "sector", "group", "factor", "z_score", "quintile")


def quintile_returns(spark: SparkSession, sf_dir: str) -> DataFrame:
    return rp.quintile_returns(_quintiled(spark, sf_dir))


def quintile_spread_report(spark: SparkSession, sf_dir: str) -> DataFrame:
    return rp.quintile_spread_report(_quintiled(spark, sf_dir))


def sector_quintile_spreads(spark: SparkSession, sf_dir: str) -> DataFrame:
    return rp.sector_quintile_spreads(_quintiled(spark, sf_dir))


def factor_quintile_curves(spark: SparkSession, sf_dir: str, from_date: dt.date = FROM_DATE) -> DataFrame:
    return rp.quintile_curves(_quintiled(spark, sf_dir), from_date)


def factor_ic_report(spark: SparkSession, sf_dir: str) -> DataFrame:
    return rp.factor_ic_report(scoring(spark, sf_dir).scores)


def filing_lookahead_report(spark: SparkSession, sf_dir: str) -> DataFrame:
    """What each factor's correlation with returns owes to figures that were not filed yet."""
    public = public_panel(spark, sf_dir)
    _, _, public_zscores = standardised(public, feeds(spark, sf_dir).members())
    return rp.lookahead_report(stored_panel(spark, sf_dir), public, scoring(spark, sf_dir).zscores, public_zscores)


def monthly_ic_series(spark: SparkSession, sf_dir: str) -> DataFrame:
    return rp.monthly_ic_series(scoring(spark, sf_dir).scores)


def score_autocorrelation(spark: SparkSession, sf_dir: str) -> DataFrame:
    return rp.score_autocorrelation(scoring(spark, sf_dir).scores)


def invest_list(spark: SparkSession, sf_dir: str) -> DataFrame:
    return rp.invest_list(scoring(spark, sf_dir).scores)


def alpha_quintile_curves(spark: SparkSession, sf_dir: str, from_date: dt.date = FROM_DATE) -> DataFrame:
    return rp.alpha_quintile_curves(scoring(spark, sf_dir).scores, from_date)


def top_quintile_history(spark: SparkSession, sf_dir: str) -> DataFrame:
    return rp.top_quintile_history(scoring(spark, sf_dir).scores)


def top_quintile_turnover(spark: SparkSession, sf_dir: str) -> DataFrame:
    return rp.top_quintile_turnover(scoring(spark, sf_dir).scores)


# Refresh and daily run ------------------------------------------------------------


def trial_refresh(spark: SparkSession, sf_dir: str, now: dt.datetime = NOW, seed: int = 42, n: int = 3) -> DataFrame:
    """Rebuild three seeded-random current members into a new store under the shared
    folder and return their new panel rows."""
    from .refresh import trial_refresh as run

    return run(feeds(spark, sf_dir), store.scratch_path(spark, "trial-refresh"), now, seed, n)


def daily_dashboard_run(
    spark: SparkSession,
    sf_dir: str,
    today: dt.date = TODAY,
    now: dt.datetime = NOW,
    from_date: dt.date = FROM_DATE,
) -> DataFrame:
    """The daily run against a new store under the shared folder: every member is stale on
    a first run, so all are rebuilt, scored and reported.  Returns the written reports."""
    from .refresh import daily_dashboard_run as run

    return run(feeds(spark, sf_dir), store.scratch_path(spark, "daily-run"), today, now, from_date)
