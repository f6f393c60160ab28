"""The monthly factor panel: 36 factors per symbol and month, stamped with the run time.

One lazy plan for all symbols at once:

1. clean daily prices (latest delivery, non-null ``adj_close``) of unquarantined symbols;
2. the five market factors, windowed per symbol on those rows;
3. each fundamental feed measured on its own rows (quarters, years, announcements);
4. on daily rows, the efficiency operands carried forward (as-of) and the efficiency
   ratios carried forward in turn;
5. each symbol's last daily row of every month;
6. on those month-end rows, every other feed column carried forward and the yields
   computed; the date becomes the first day of the next month.

Everything is partitioned by symbol.  A symbol's daily history is bounded by the trading
calendar, so no task grows with the size of the universe; the stacked feed rows are
already hash-partitioned by symbol, so the unions add no shuffle.  Month-end rows are shuffled
once more, so that step 6 has tasks of its own.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .. import catalog, schemas
from ..functions import month_label, safe_div
from ..operators import fundamentals as fm
from ..operators.asof import BELONGS_TO, asof_fill, carry_forward
from ..operators.timeseries import daily_price_factors, last_of_month
from ..operators.universe import stamp_snapshot, symbol_quarantine, without
from ..sources.feeds import Feeds

FUNDAMENTAL_FEEDS = (
    "key_metrics",
    "ratios",
    "cash_flows",
    "balance_sheets",
    "income_statements",
    "earnings_reports",
    "analyst_estimates",
    "employee_filings",
)

# Key-metric columns used by the yields and by the renamed factors.
_KEY_METRIC_INPUTS = tuple(dict.fromkeys(
    [catalog.YIELD_INPUTS[f] for f in catalog.YIELD_INPUTS if catalog.YIELD_INPUTS[f] in schemas.KEY_METRIC_VALUES]
    + [col for feed, col in catalog.RENAMED_COLUMNS.values() if feed == "key_metrics"]
))
_RATIO_INPUTS = tuple(col for feed, col in catalog.RENAMED_COLUMNS.values() if feed == "ratios")


def quarantine(feeds: Feeds) -> DataFrame:
    """The symbol quarantine of one run's feeds: see :func:`symbol_quarantine`."""
    return symbol_quarantine(
        feeds.members(),
        feeds.prices(),
        [feeds.flagged(name) for name in FUNDAMENTAL_FEEDS],
    )


def statement_frame(feeds: Feeds) -> DataFrame:
    """Solvency ratios of each cash-flow statement with its same-date balance sheet."""
    return fm.statement_measures(feeds.fundamentals("cash_flows"), feeds.fundamentals("balance_sheets"))


def yield_feeds(feeds: Feeds) -> list[DataFrame]:
    """Per-share inputs of the eight yields, each frame dated by its own feed."""
    ttm = fm.ttm_eps(feeds.fundamentals("earnings_reports"))
    est = fm.estimate_measures(feeds.fundamentals("analyst_estimates")).select("symbol", "date", "fy1_eps", "fy2_eps")
    per_share = [c for c in catalog.YIELD_INPUTS.values() if c in schemas.KEY_METRIC_VALUES]
    km = feeds.fundamentals("key_metrics").select("symbol", "date", *per_share)
    return [ttm, est, km]


def efficiency_feeds(feeds: Feeds) -> list[DataFrame]:
    """Revenue, equity, free cash flow and head count, each frame dated by its own feed."""
    income = feeds.fundamentals("income_statements").select("symbol", "date", "revenue")
    stm = statement_frame(feeds).select("symbol", "date", "total_stockholders_equity", "free_cash_flow")
    return [income, stm, feeds.employment()]


def yield_columns() -> dict:
    """``value_* = carried per-share input / adj_close`` for the eight yields."""
    return {f: safe_div(src, "adj_close") for f, src in catalog.YIELD_INPUTS.items()}


def efficiency_columns() -> dict:
    """Equity turnover and free cash flow per employee from carried operands."""
    return {
        "efficiency_equity_turnover": safe_div("revenue", "total_stockholders_equity"),
        "efficiency_cash_flow_employee": safe_div("free_cash_flow", F.col("employee_count").cast("double")),
    }


def publication_dates(feeds: Feeds) -> DataFrame:
    """When each quarter (``symbol``, ``date``) was ``published``: once every statement there
    is for it had been filed for the first time."""
    filings = [
        feeds.raw(name).select("symbol", "date", "filing_date", F.lit(name).alias("statement"))
        for name in ("cash_flows", "balance_sheets", "income_statements")
    ]
    first = filings[0].union(filings[1]).union(filings[2]).groupBy("symbol", "date", "statement").agg(
        F.min("filing_date").alias("filed")
    )
    return first.groupBy("symbol", "date").agg(F.max("filed").alias("published"))


def _once_published(frames: list[DataFrame], published: DataFrame | None) -> list[DataFrame]:
    """Rows of quarters, dated by when they were published; those that never were go."""
    if published is None:
        return frames
    return [
        frame.join(published, ["symbol", "date"])
        .withColumns({BELONGS_TO: F.col("date"), "date": F.greatest("date", "published")})
        .drop("published")
        for frame in frames
    ]


def _restrict(frames: list[DataFrame], symbols: DataFrame | None, divide: Callable[[DataFrame], DataFrame]) -> list[DataFrame]:
    """The rows of the listed symbols, divided like the rows that they are to meet."""
    if symbols is not None:
        frames = [f.join(symbols, "symbol", "left_semi") for f in frames]
    return [divide(f) for f in frames]


def price_yields(feeds: Feeds, daily: DataFrame) -> DataFrame:
    """The eight price yields on every clean daily row, from as-of per-share inputs."""
    filled = asof_fill(daily.select("symbol", "date", "adj_close"), _restrict(yield_feeds(feeds), None, feeds.by_symbol))
    return filled.select("symbol", "date", *[e.alias(f) for f, e in yield_columns().items()])


def efficiency_ratios(feeds: Feeds, daily: DataFrame) -> DataFrame:
    """Equity turnover and free cash flow per employee on every clean daily row; the
    operands may come from different dates."""
    filled = asof_fill(daily.select("symbol", "date", "adj_close"), _restrict(efficiency_feeds(feeds), None, feeds.by_symbol))
    return filled.select("symbol", "date", *[e.alias(f) for f, e in efficiency_columns().items()])


def asof_key_metrics(feeds: Feeds, daily: DataFrame) -> DataFrame:
    """Every clean daily row with the latest known value of each key-metrics column."""
    km = feeds.fundamentals("key_metrics").select("symbol", "date", *schemas.KEY_METRIC_VALUES)
    return asof_fill(daily.select("symbol", "date", "adj_close"), [feeds.by_symbol(km)])


def monthly_factors(
    feeds: Feeds, daily: DataFrame, symbols: DataFrame | None = None, published: DataFrame | None = None
) -> DataFrame:
    """All 36 factors on each symbol's last clean daily row of every month.

    Every factor takes the latest non-null value for its symbol dated on or before that
    daily row.  Two as-of passes keep the per-row work small:

    * on daily rows, only what changes between month ends in a way a month-end row cannot
      see: the five market factors and the efficiency ratios, whose carried value may come
      from a mid-month day when today's divisor is zero;
    * on month-end rows, every other feed column.  Yields need no carrying: prices of
      scored symbols are positive, so a yield is null only before its input first appears.

    ``symbols``, when given, limits the feed rows to those symbols before they are
    stacked, so a partial rebuild windows only the rebuilt symbols' feeds.

    With ``published``, the :func:`publication_dates`, the figures of a quarter count only
    from the day on which they were public.
    """
    market = daily_price_factors(daily, feeds.market())
    *quarterly, employment = efficiency_feeds(feeds)
    eff_frames = _restrict([*_once_published(quarterly, published), employment], symbols, feeds.by_symbol)
    eff_inputs = ["revenue", "total_stockholders_equity", "free_cash_flow", "employee_count"]
    on_days = asof_fill(market, eff_frames, [*catalog.MARKET_FACTORS, *eff_inputs])
    ratios = efficiency_columns()
    on_days = carry_forward(
        on_days.select("symbol", "date", "adj_close", *catalog.MARKET_FACTORS,
                       *[e.alias(f) for f, e in ratios.items()]),
        list(ratios),
    )
    month_ends = feeds.months_by_symbol(last_of_month(on_days))

    key_metrics = feeds.fundamentals("key_metrics")
    km = key_metrics.select("symbol", "date", *_KEY_METRIC_INPUTS)
    ratio_feed = feeds.fundamentals("ratios").select("symbol", "date", *_RATIO_INPUTS)
    est = fm.estimate_measures(feeds.fundamentals("analyst_estimates")).select(
        "symbol", "date", *catalog.ESTIMATE_FACTORS.values()
    )
    quality = fm.key_metric_measures(key_metrics)
    stm = statement_frame(feeds).drop("total_stockholders_equity", "free_cash_flow")
    quarterly = _once_published([km, ratio_feed, stm, quality], published)
    stacked = _restrict([*quarterly, est, *yield_feeds(feeds)[:2]], symbols, feeds.months_by_symbol)
    fill: list[str] = []
    for frame in stacked:
        fill += [c for c in frame.columns if c not in ("symbol", "date", BELONGS_TO) and c not in fill]
    filled = asof_fill(month_ends, stacked, fill)
    plain = {f: F.col(col) for f, (_, col) in catalog.RENAMED_COLUMNS.items()}
    plain.update({f: F.col(col) for f, col in catalog.ESTIMATE_FACTORS.items()})
    plain.update(yield_columns())
    exprs = [plain.get(f, F.col(f)).alias(f) for f in catalog.FACTOR_COLUMNS]
    return filled.select("symbol", month_label("date").alias("date"), "adj_close", *exprs)


def monthly_factor_panel(
    feeds: Feeds, now: dt.datetime, excluded: DataFrame | None = None, published: DataFrame | None = None
) -> DataFrame:
    """The monthly panel of every priced, unquarantined symbol, stamped with ``now``.

    ``excluded`` lists symbols to leave out (default: the run's quarantine).  With
    ``published`` it holds only what was public, as in :func:`monthly_factors`.
    """
    if excluded is None:
        excluded = quarantine(feeds)
    daily = without(feeds.clean_prices(), excluded)
    monthly = monthly_factors(feeds, daily, published=published)
    return stamp_snapshot(monthly, now).select(*schemas.PANEL_COLUMNS)


def panel_for(feeds: Feeds, now: dt.datetime, symbols: DataFrame, excluded: DataFrame | None = None) -> DataFrame:
    """The monthly panel restricted to the listed symbols (a refresh's rebuild set).

    The restriction is a semi-join on the clean prices, so only those symbols' histories
    are windowed; the feeds of other symbols reach no window.
    """
    if excluded is None:
        excluded = quarantine(feeds)
    sym = symbols.select("symbol").distinct()
    daily = without(feeds.clean_prices().join(sym, "symbol", "left_semi"), excluded)
    monthly = monthly_factors(feeds, daily, sym)
    return stamp_snapshot(monthly, now).select(*schemas.PANEL_COLUMNS)
