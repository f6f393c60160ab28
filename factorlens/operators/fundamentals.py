"""Measures computed on each fundamental feed's own rows, before they meet prices.

Each feed is windowed per symbol in ascending date on its own rows (quarters, years or
announcements), exactly as cleaned by :mod:`factorlens.sources.feeds`.  The measures
then reach the daily price rows through :func:`factorlens.operators.asof.asof_fill`.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions import growth, rolling, safe_div, series


def estimate_measures(estimates: DataFrame, n: int = 5) -> DataFrame:
    """Forward EPS one and two rows ahead, and the ``n``-row mean growth of the EPS and
    revenue estimates (first value at row ``n + 1``)."""
    ts = series()
    eps, rev = "estimated_eps_avg", "estimated_revenue_avg"
    s = estimates.select(
        "symbol",
        "date",
        F.lead(eps, 1).over(ts).alias("fy1_eps"),
        F.lead(eps, 2).over(ts).alias("fy2_eps"),
        growth(eps, F.lag(eps).over(ts)).alias("_g_eps"),
        growth(rev, F.lag(rev).over(ts)).alias("_g_rev"),
    )
    return s.select(
        "symbol",
        "date",
        "fy1_eps",
        "fy2_eps",
        rolling(F.avg, "_g_eps", n, ts).alias("long_term_growth"),
        rolling(F.avg, "_g_rev", n, ts).alias("long_term_sales_growth"),
    )


def ttm_eps(earnings: DataFrame, n: int = 4) -> DataFrame:
    """Sum of the last ``n`` reported EPS values at each announcement; null unless all
    ``n`` are known.  Scheduled announcements without EPS are rows too."""
    return earnings.select("symbol", "date", rolling(F.sum, "eps", n, series()).alias("ttm_eps"))


def key_metric_measures(key_metrics: DataFrame, n: int = 12) -> DataFrame:
    """Earnings quality over ``n`` quarters: the sample standard deviation of net margin
    (net income over revenue per share) and the median of cash conversion (operating
    cash flow over net income per share)."""
    ts = series()
    s = key_metrics.select(
        "symbol",
        "date",
        safe_div("operating_cash_flow_per_share", "net_income_per_share").alias("_conv"),
        safe_div("net_income_per_share", "revenue_per_share").alias("_margin"),
    )
    return s.select(
        "symbol",
        "date",
        rolling(F.stddev_samp, "_margin", n, ts).alias("quality_net_profit_variability"),
        rolling(lambda x: F.percentile(x, 0.5), "_conv", n, ts).alias("quality_cash_flow_variability"),
    )


def statement_measures(cash_flows: DataFrame, balance_sheets: DataFrame) -> DataFrame:
    """Solvency and investment ratios of each cash-flow statement with the balance sheet
    of the same symbol and date (balance values null when there is none).

    Both feeds arrive hash-partitioned by symbol, so the join needs no new shuffle.
    """
    b = balance_sheets.select(
        "symbol",
        "date",
        "short_term_debt",
        "long_term_debt",
        "capital_lease_obligations",
        "total_equity",
        "cash_and_short_term_investments",
        "total_assets",
        "total_current_assets",
        "total_current_liabilities",
        "total_stockholders_equity",
        "total_debt",
    )
    j = cash_flows.join(b, ["symbol", "date"], "left")
    invested_capital = (
        F.col("short_term_debt")
        + F.col("long_term_debt")
        + F.col("capital_lease_obligations")
        + F.col("total_equity")
        + F.col("cash_and_short_term_investments")
    )
    total_capital = F.col("total_current_assets") - F.col("total_current_liabilities")
    return j.select(
        "symbol",
        "date",
        safe_div("operating_cash_flow", "total_debt").alias("solvency_cash_flow_coverage"),
        safe_div("capital_expenditure", "total_assets").alias("solvency_capex_assets"),
        safe_div("total_debt", total_capital).alias("solvency_debt_capital"),
        safe_div("total_debt", "total_stockholders_equity").alias("solvency_financial_leverage"),
        safe_div(-F.col("net_cash_used_for_investing_activites"), invested_capital).alias(
            "growth_cfi_invested_capital"
        ),
        "total_stockholders_equity",
        "free_cash_flow",
    )


def piotroski_scores(income: DataFrame, cash_flows: DataFrame, balance_sheets: DataFrame) -> DataFrame:
    """Piotroski's nine points of financial strength for each quarter with all three
    statements, and their sum.

    Changes are measured against the latest quarter dated 360 to 370 days earlier.  A point
    is null if one of its values is unknown or a divisor is zero, and so is then the score.
    """
    keys = ["symbol", "date"]
    values = {
        "income": F.col("net_income"),
        "cash": F.col("operating_cash_flow"),
        "roa": safe_div("net_income", "total_assets"),
        "debt": safe_div("long_term_debt", "total_assets"),
        "liquidity": safe_div("total_current_assets", "total_current_liabilities"),
        "shares": F.col("weighted_average_shs_out"),
        "margin": safe_div("gross_profit", "revenue"),
        "turnover": safe_div("revenue", "total_assets"),
    }
    quarters = (
        income.select(*keys, "net_income", "weighted_average_shs_out", "gross_profit", "revenue")
        .join(cash_flows.select(*keys, "operating_cash_flow"), keys)
        .join(
            balance_sheets.select(
                *keys, "total_assets", "long_term_debt", "total_current_assets", "total_current_liabilities"
            ),
            keys,
        )
        .select(*keys, F.struct(*[v.alias(k) for k, v in values.items()]).alias("now"))
    )
    year_before = series(order=(F.unix_date("date"),)).rangeBetween(-370, -360)
    q = quarters.withColumn("prior", F.last("now").over(year_before))
    now, prior = q["now"], q["prior"]
    points = {
        "profitable": now["income"] > 0,
        "cash_positive": now["cash"] > 0,
        "roa_up": now["roa"] > prior["roa"],
        "cash_above_income": now["cash"] > now["income"],
        "debt_down": now["debt"] < prior["debt"],
        "liquidity_up": now["liquidity"] > prior["liquidity"],
        "no_dilution": now["shares"] <= prior["shares"],
        "margin_up": now["margin"] > prior["margin"],
        "turnover_up": now["turnover"] > prior["turnover"],
    }
    scored = q.select(*keys, *[holds.cast("long").alias(name) for name, holds in points.items()])
    return scored.withColumn("score", sum((F.col(name) for name in points), F.lit(0).cast("long")))
