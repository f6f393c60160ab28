-- Twelve-quarter spread of net margin and median cash conversion.
WITH km AS (
    SELECT DISTINCT symbol, date AS date, CASE WHEN isfinite(book_value_per_share) THEN book_value_per_share END AS book_value_per_share, CASE WHEN isfinite(tangible_book_value_per_share) THEN tangible_book_value_per_share END AS tangible_book_value_per_share, CASE WHEN isfinite(operating_cash_flow_per_share) THEN operating_cash_flow_per_share END AS operating_cash_flow_per_share, CASE WHEN isfinite(free_cash_flow_per_share) THEN free_cash_flow_per_share END AS free_cash_flow_per_share, CASE WHEN isfinite(revenue_per_share) THEN revenue_per_share END AS revenue_per_share, CASE WHEN isfinite(roe) THEN roe END AS roe, CASE WHEN isfinite(roic) THEN roic END AS roic, CASE WHEN isfinite(return_on_tangible_assets) THEN return_on_tangible_assets END AS return_on_tangible_assets, CASE WHEN isfinite(current_ratio) THEN current_ratio END AS current_ratio, CASE WHEN isfinite(dividend_yield) THEN dividend_yield END AS dividend_yield, CASE WHEN isfinite(debt_to_equity) THEN debt_to_equity END AS debt_to_equity, CASE WHEN isfinite(receivables_turnover) THEN receivables_turnover END AS receivables_turnover, CASE WHEN isfinite(net_income_per_share) THEN net_income_per_share END AS net_income_per_share, NULL AS _pad FROM key_metrics
), km_bad AS (
    SELECT symbol FROM km GROUP BY symbol, date HAVING count(*) > 1
), km_clean AS (
    SELECT * FROM km WHERE symbol NOT IN (SELECT symbol FROM km_bad)
), r AS (
    SELECT symbol, date,
           operating_cash_flow_per_share / nullif(net_income_per_share, 0) AS a,
           net_income_per_share / nullif(revenue_per_share, 0) AS b
    FROM km_clean
)
SELECT symbol, date,
       CASE WHEN count(b) OVER f = 12 THEN stddev_samp(b) OVER f END AS quality_net_profit_variability,
       CASE WHEN count(a) OVER f = 12 THEN quantile_cont(a, 0.5) OVER f END AS quality_cash_flow_variability
FROM r WINDOW f AS (PARTITION BY symbol ORDER BY date ROWS BETWEEN 11 PRECEDING AND CURRENT ROW)
