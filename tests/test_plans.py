"""Physical plans: built-in expressions only, no all-pairs joins, ordering windows without
a partition key only on calendar-bounded series, and pruned scans of the price table."""

from __future__ import annotations

import re

import pytest

from factorlens.plans import jobs

from .conftest import data_dir

JOBS = (
    "latest_price_deliveries", "daily_returns", "daily_price_factors", "month_end_prices",
    "monthly_forward_returns", "delivery_restatements", "data_age_report", "stale_symbols",
    "market_index_cache", "benchmark_curve", "estimate_measures", "ttm_eps", "key_metric_measures",
    "statement_measures", "employment_feed", "asof_fundamentals", "price_yields", "efficiency_ratios",
    "latest_universe", "daily_latest_members", "member_sector_pairs", "symbol_quarantine",
    "monthly_factor_panel", "factor_long_panel", "coverage_cutoff", "factor_ic_by_sector", "factor_weights",
    "group_scores", "group_weights", "alpha_scores", "complete_scores", "score_quintiles", "quintile_returns",
    "quintile_spread_report", "sector_quintile_spreads", "factor_ic_report", "monthly_ic_series",
    "score_autocorrelation", "invest_list", "top_quintile_history", "top_quintile_turnover",
    "alpha_quintile_curves", "factor_quintile_curves", "factor_pair_correlations", "factor_coverage_by_month",
    "approx_coverage_counts", "approx_quintile_breaks", "market_model_factors", "earnings_surprise_drift",
)
# Series with one row per month or per index day may be ordered in a single window.
CALENDAR_SERIES = {"coverage_cutoff", "benchmark_curve", "top_quintile_turnover"}
UNPARTITIONED = re.compile(r"windowspecdefinition\((?:specifiedwindowframe|[^,()]+ (?:ASC|DESC))")


def plan_of(spark, name):
    df = getattr(jobs, name)(spark, data_dir("sf0.001"))
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", JOBS)
def test_plan_shape(spark, name):
    plan = plan_of(spark, name)
    for banned in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"):
        assert banned not in plan, banned
    if "MapInPandas" in plan:
        assert name == "factor_pair_correlations"
    if name not in CALENDAR_SERIES:
        assert not UNPARTITIONED.search(plan)


def test_price_scan_reads_only_needed_columns(spark):
    plan = plan_of(spark, "monthly_factor_panel")
    scans = [line for line in plan.splitlines() if "FileScan" in line and "price_history" in line]
    assert scans
    for line in scans:
        read = re.search(r"ReadSchema: struct<([^>]*)>", line).group(1)
        assert "open" not in read and "volume" not in read and "high" not in read


def test_work_on_month_ends_has_tasks_of_its_own(spark):
    plan = plan_of(spark, "monthly_factor_panel")
    parts = {int(n) for n in re.findall(r"hashpartitioning\(symbol#\d+, (\d+)\), REPARTITION_BY_NUM", plan)}
    assert parts == {8, 2}
