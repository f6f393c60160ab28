"""Declared schemas of every landed feed and stored table.

Feeds are always read with these schemas, never inferred, so a changed or partial
file fails loudly instead of silently changing types.
"""

from __future__ import annotations

from pyspark.sql.types import (
    BooleanType,
    DateType,
    DoubleType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

from .catalog import FACTOR_COLUMNS


def _schema(*fields: tuple[str, object]) -> StructType:
    return StructType([StructField(name, dtype(), True) for name, dtype in fields])


def _doubles(*names: str) -> tuple[tuple[str, object], ...]:
    return tuple((n, DoubleType) for n in names)


PRICE_HISTORY = _schema(
    ("symbol", StringType),
    ("date", DateType),
    *_doubles("open", "high", "low", "close", "adj_close"),
    ("volume", LongType),
    ("delivery_id", LongType),
    ("retrieved_at", TimestampType),
)

INDEX_LEVELS = _schema(
    ("date", DateType),
    *_doubles("open", "high", "low", "close", "adj_close"),
    ("volume", LongType),
    ("collected_date", DateType),
)

MEMBERS = _schema(
    ("retrieved_sys_date", DateType),
    ("retrieved_date", TimestampType),
    ("symbol", StringType),
    ("name", StringType),
    ("cik", LongType),
    ("sector", StringType),
    ("sub_sector", StringType),
    ("weight", DoubleType),
    ("shares_held", LongType),
)

KEY_METRIC_VALUES = (
    "book_value_per_share",
    "tangible_book_value_per_share",
    "operating_cash_flow_per_share",
    "free_cash_flow_per_share",
    "revenue_per_share",
    "roe",
    "roic",
    "return_on_tangible_assets",
    "current_ratio",
    "dividend_yield",
    "debt_to_equity",
    "receivables_turnover",
    "net_income_per_share",
)

KEY_METRICS = _schema(
    ("symbol", StringType),
    ("date", DateType),
    ("period", StringType),
    *_doubles(*KEY_METRIC_VALUES),
)

RATIO_VALUES = (
    "quick_ratio",
    "asset_turnover",
    "gross_profit_margin",
    "operating_profit_margin",
    "net_profit_margin",
)

RATIOS = _schema(
    ("symbol", StringType),
    ("date", DateType),
    ("period", StringType),
    *_doubles(*RATIO_VALUES),
)

CASH_FLOW_VALUES = (
    "capital_expenditure",
    "operating_cash_flow",
    "net_cash_used_for_investing_activites",
    "free_cash_flow",
)

CASH_FLOWS = _schema(
    ("symbol", StringType),
    ("date", DateType),
    ("period", StringType),
    ("reported_currency", StringType),
    *_doubles(*CASH_FLOW_VALUES),
    ("filing_date", DateType),
)

BALANCE_VALUES = (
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
    "net_debt",
)

BALANCE_SHEETS = _schema(
    ("symbol", StringType),
    ("date", DateType),
    ("period", StringType),
    ("reported_currency", StringType),
    *_doubles(*BALANCE_VALUES),
    ("filing_date", DateType),
)

INCOME_STATEMENTS = _schema(
    ("symbol", StringType),
    ("date", DateType),
    ("period", StringType),
    ("reported_currency", StringType),
    *_doubles("revenue", "gross_profit", "operating_income", "net_income", "eps"),
    ("weighted_average_shs_out", LongType),
    ("filing_date", DateType),
)

EARNINGS_REPORTS = _schema(
    ("symbol", StringType),
    ("date", DateType),
    ("fiscal_date_ending", DateType),
    *_doubles("eps", "eps_estimated", "revenue", "revenue_estimated"),
    ("time", StringType),
    ("updated_from_date", DateType),
)

ANALYST_ESTIMATES = _schema(
    ("symbol", StringType),
    ("date", DateType),
    *_doubles(
        "estimated_revenue_low",
        "estimated_revenue_high",
        "estimated_revenue_avg",
        "estimated_eps_avg",
        "estimated_eps_high",
        "estimated_eps_low",
    ),
    ("number_analyst_estimated_revenue", LongType),
    ("number_analysts_estimated_eps", LongType),
)

EMPLOYEE_FILINGS = _schema(
    ("symbol", StringType),
    ("cik", LongType),
    ("acceptance_time", TimestampType),
    ("period_of_report", DateType),
    ("company_name", StringType),
    ("form_type", StringType),
    ("filing_date", DateType),
    ("employee_count", LongType),
    ("source", StringType),
)

FEEDS: dict[str, StructType] = {
    "price_history": PRICE_HISTORY,
    "index_levels": INDEX_LEVELS,
    "members": MEMBERS,
    "key_metrics": KEY_METRICS,
    "ratios": RATIOS,
    "cash_flows": CASH_FLOWS,
    "balance_sheets": BALANCE_SHEETS,
    "income_statements": INCOME_STATEMENTS,
    "earnings_reports": EARNINGS_REPORTS,
    "analyst_estimates": ANALYST_ESTIMATES,
    "employee_filings": EMPLOYEE_FILINGS,
}

# Key of each fundamental feed, used by the cleaning rules and the quarantine.
FEED_KEYS: dict[str, tuple[str, str]] = {
    "key_metrics": ("symbol", "date"),
    "ratios": ("symbol", "date"),
    "cash_flows": ("symbol", "date"),
    "balance_sheets": ("symbol", "date"),
    "income_statements": ("symbol", "date"),
    "earnings_reports": ("symbol", "date"),
    "analyst_estimates": ("symbol", "date"),
    "employee_filings": ("symbol", "filing_date"),
}


def numeric_columns(schema: StructType) -> list[str]:
    """Names of the double and bigint columns of a schema."""
    return [f.name for f in schema.fields if isinstance(f.dataType, (DoubleType, LongType))]


def double_columns(schema: StructType) -> list[str]:
    return [f.name for f in schema.fields if isinstance(f.dataType, DoubleType)]


PANEL = StructType(
    [
        StructField("retrieved_sys_date", DateType(), True),
        StructField("retrieved_date", TimestampType(), True),
        StructField("date", DateType(), True),
        StructField("symbol", StringType(), True),
        StructField("adj_close", DoubleType(), True),
    ]
    + [StructField(c, DoubleType(), True) for c in FACTOR_COLUMNS]
)

PANEL_COLUMNS: list[str] = [f.name for f in PANEL.fields]

# The panel as older installations stored it: dates as text, times in epoch seconds.
TEXT_PANEL = _schema(
    ("retrieved_sys_date", StringType),
    ("retrieved_date", DoubleType),
    ("date", StringType),
    ("symbol", StringType),
    ("adj_close", DoubleType),
    *_doubles(*FACTOR_COLUMNS),
)

QUARANTINE = _schema(("symbol", StringType), ("reason", StringType))

SCORES = _schema(
    ("symbol", StringType),
    ("date", DateType),
    ("factor", StringType),
    ("group", StringType),
    ("z_score", DoubleType),
    ("name", StringType),
    ("sector", StringType),
    ("sub_sector", StringType),
    ("one_month_fwd", DoubleType),
)

COVERAGE = _schema(("date", DateType), ("symbols", LongType), ("is_cutoff", BooleanType))
