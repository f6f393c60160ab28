"""The factor catalog: the 36 factor columns of the monthly panel, in output order.

Each column is named ``<group>_<factor>``.  The group is the text before the first
underscore; the catalog drives the panel projection, the wide-to-long unpivot and
the readable labels used by every score table.
"""

from __future__ import annotations

# The 36 factor columns of the monthly panel, in their output order.
FACTOR_COLUMNS: tuple[str, ...] = (
    "market_1_y_volatility",
    "market_lt_st_momentum",
    "market_lt_st_rsi",
    "market_lt_ulcer_index",
    "market_up_down_beta",
    "value_earnings_yield",
    "value_earnings_yield_fy_1",
    "value_earnings_yield_fy_2",
    "value_dividend_yield",
    "value_book_price",
    "value_tangible_book_price",
    "value_operating_cf_yield",
    "value_free_cash_flow_yield",
    "value_sales_price",
    "profitability_roe",
    "profitability_roa",
    "profitability_roic",
    "profitability_gross_margin",
    "profitability_operating_margin",
    "profitability_net_margin",
    "solvency_current_ratio",
    "solvency_quick_ratio",
    "solvency_cash_flow_coverage",
    "solvency_capex_assets",
    "solvency_debt_capital",
    "solvency_debt_equity",
    "solvency_financial_leverage",
    "growth_cfi_invested_capital",
    "growth_ltg",
    "growth_predicted_sales_growth",
    "quality_net_profit_variability",
    "quality_cash_flow_variability",
    "efficiency_asset_turnover",
    "efficiency_equity_turnover",
    "efficiency_receivables_turnover",
    "efficiency_cash_flow_employee",
)

MARKET_FACTORS: tuple[str, ...] = FACTOR_COLUMNS[:5]

# Panel columns that are feed columns under a factor name: factor -> (feed, column).
RENAMED_COLUMNS: dict[str, tuple[str, str]] = {
    "value_dividend_yield": ("key_metrics", "dividend_yield"),
    "profitability_roe": ("key_metrics", "roe"),
    "profitability_roa": ("key_metrics", "return_on_tangible_assets"),
    "profitability_roic": ("key_metrics", "roic"),
    "profitability_gross_margin": ("ratios", "gross_profit_margin"),
    "profitability_operating_margin": ("ratios", "operating_profit_margin"),
    "profitability_net_margin": ("ratios", "net_profit_margin"),
    "solvency_current_ratio": ("key_metrics", "current_ratio"),
    "solvency_quick_ratio": ("ratios", "quick_ratio"),
    "solvency_debt_equity": ("key_metrics", "debt_to_equity"),
    "efficiency_asset_turnover": ("ratios", "asset_turnover"),
    "efficiency_receivables_turnover": ("key_metrics", "receivables_turnover"),
}

# Yield factors: factor -> per-share input divided by the day's price.
YIELD_INPUTS: dict[str, str] = {
    "value_earnings_yield": "ttm_eps",
    "value_earnings_yield_fy_1": "fy1_eps",
    "value_earnings_yield_fy_2": "fy2_eps",
    "value_book_price": "book_value_per_share",
    "value_tangible_book_price": "tangible_book_value_per_share",
    "value_operating_cf_yield": "operating_cash_flow_per_share",
    "value_free_cash_flow_yield": "free_cash_flow_per_share",
    "value_sales_price": "revenue_per_share",
}

STATEMENT_FACTORS: tuple[str, ...] = (
    "solvency_cash_flow_coverage",
    "solvency_capex_assets",
    "solvency_debt_capital",
    "solvency_financial_leverage",
    "growth_cfi_invested_capital",
)

QUALITY_FACTORS: tuple[str, ...] = (
    "quality_net_profit_variability",
    "quality_cash_flow_variability",
)

ESTIMATE_FACTORS: dict[str, str] = {
    "growth_ltg": "long_term_growth",
    "growth_predicted_sales_growth": "long_term_sales_growth",
}

EFFICIENCY_FACTORS: tuple[str, ...] = (
    "efficiency_equity_turnover",
    "efficiency_cash_flow_employee",
)

ALPHA_LABEL = "alpha"


def split_label(column: str) -> tuple[str, str]:
    """Readable (group, factor) of a factor column, as the score tables show them.

    The name is split at its first underscore; underscores in the rest become spaces
    and each word is title-cased, so ``market_1_y_volatility`` gives
    ``("Market", "1 Y Volatility")``.  This mirrors Spark's ``initcap``, which
    :func:`factorlens.functions.exprs.factor_labels` applies on the cluster.
    """
    group, factor = column.split("_", 1)

    def title(text: str) -> str:
        return " ".join(w[:1].upper() + w[1:].lower() for w in text.replace("_", " ").split(" "))

    return title(group), title(factor)


def group_labels() -> tuple[str, ...]:
    """The seven readable group names, in catalog order."""
    seen: list[str] = []
    for col in FACTOR_COLUMNS:
        g = split_label(col)[0]
        if g not in seen:
            seen.append(g)
    return tuple(seen)
