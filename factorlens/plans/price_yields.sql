-- Eight per-share inputs, each carried to the price row from its own feed, over the price.
WITH deliveries AS (
    SELECT symbol, retrieved_at, delivery_id FROM price_history GROUP BY ALL
), latest AS (
    SELECT symbol, arg_max(delivery_id, (retrieved_at, delivery_id)) AS delivery_id
    FROM deliveries GROUP BY symbol
), clean AS (
    SELECT DISTINCT p.symbol, p.date, p.adj_close
    FROM price_history p JOIN latest l ON p.symbol = l.symbol AND p.delivery_id = l.delivery_id
    WHERE p.date >= DATE '1900-01-01' AND isfinite(p.adj_close)
), km AS (
    SELECT DISTINCT symbol, date AS date, CASE WHEN isfinite(book_value_per_share) THEN book_value_per_share END AS book_value_per_share, CASE WHEN isfinite(tangible_book_value_per_share) THEN tangible_book_value_per_share END AS tangible_book_value_per_share, CASE WHEN isfinite(operating_cash_flow_per_share) THEN operating_cash_flow_per_share END AS operating_cash_flow_per_share, CASE WHEN isfinite(free_cash_flow_per_share) THEN free_cash_flow_per_share END AS free_cash_flow_per_share, CASE WHEN isfinite(revenue_per_share) THEN revenue_per_share END AS revenue_per_share, CASE WHEN isfinite(roe) THEN roe END AS roe, CASE WHEN isfinite(roic) THEN roic END AS roic, CASE WHEN isfinite(return_on_tangible_assets) THEN return_on_tangible_assets END AS return_on_tangible_assets, CASE WHEN isfinite(current_ratio) THEN current_ratio END AS current_ratio, CASE WHEN isfinite(dividend_yield) THEN dividend_yield END AS dividend_yield, CASE WHEN isfinite(debt_to_equity) THEN debt_to_equity END AS debt_to_equity, CASE WHEN isfinite(receivables_turnover) THEN receivables_turnover END AS receivables_turnover, CASE WHEN isfinite(net_income_per_share) THEN net_income_per_share END AS net_income_per_share, NULL AS _pad FROM key_metrics
), km_bad AS (
    SELECT symbol FROM km GROUP BY symbol, date HAVING count(*) > 1
), km_clean AS (
    SELECT * FROM km WHERE symbol NOT IN (SELECT symbol FROM km_bad)
), er AS (
    SELECT DISTINCT symbol, date AS date, CASE WHEN isfinite(eps) THEN eps END AS eps, CASE WHEN isfinite(eps_estimated) THEN eps_estimated END AS eps_estimated, CASE WHEN isfinite(revenue) THEN revenue END AS revenue, CASE WHEN isfinite(revenue_estimated) THEN revenue_estimated END AS revenue_estimated, NULL AS _pad FROM earnings_reports
), er_bad AS (
    SELECT symbol FROM er GROUP BY symbol, date HAVING count(*) > 1
), er_clean AS (
    SELECT * FROM er WHERE symbol NOT IN (SELECT symbol FROM er_bad)
),
est AS (
    SELECT DISTINCT symbol, date AS date, CASE WHEN isfinite(estimated_revenue_low) THEN estimated_revenue_low END AS estimated_revenue_low, CASE WHEN isfinite(estimated_revenue_high) THEN estimated_revenue_high END AS estimated_revenue_high, CASE WHEN isfinite(estimated_revenue_avg) THEN estimated_revenue_avg END AS estimated_revenue_avg, CASE WHEN isfinite(estimated_eps_avg) THEN estimated_eps_avg END AS estimated_eps_avg, CASE WHEN isfinite(estimated_eps_high) THEN estimated_eps_high END AS estimated_eps_high, CASE WHEN isfinite(estimated_eps_low) THEN estimated_eps_low END AS estimated_eps_low, number_analyst_estimated_revenue, number_analysts_estimated_eps, NULL AS _pad FROM analyst_estimates
), est_bad AS (
    SELECT symbol FROM est GROUP BY symbol, date HAVING count(*) > 1
), est_clean AS (
    SELECT * FROM est WHERE symbol NOT IN (SELECT symbol FROM est_bad)
), ttm AS (
    SELECT symbol, date, CASE WHEN count(eps) OVER f = 4 THEN sum(eps) OVER f END AS ttm_eps
    FROM er_clean WINDOW f AS (PARTITION BY symbol ORDER BY date ROWS BETWEEN 3 PRECEDING AND CURRENT ROW)
), fwd AS (
    SELECT symbol, date, lead(estimated_eps_avg, 1) OVER w AS fy1_eps, lead(estimated_eps_avg, 2) OVER w AS fy2_eps
    FROM est_clean WINDOW w AS (PARTITION BY symbol ORDER BY date)
), stacked AS (
    SELECT symbol, date, adj_close, 1 AS is_price FROM clean
    UNION ALL BY NAME SELECT symbol, date, 0 AS is_price, ttm_eps FROM ttm
    UNION ALL BY NAME SELECT symbol, date, 0 AS is_price, fy1_eps, fy2_eps FROM fwd
    UNION ALL BY NAME SELECT symbol, date, 0 AS is_price, book_value_per_share, tangible_book_value_per_share,
        operating_cash_flow_per_share, free_cash_flow_per_share, revenue_per_share FROM km_clean
), filled AS (
    SELECT symbol, date, adj_close, is_price,
           last_value(ttm_eps IGNORE NULLS) OVER w AS ttm_eps,
           last_value(fy1_eps IGNORE NULLS) OVER w AS fy1_eps,
           last_value(fy2_eps IGNORE NULLS) OVER w AS fy2_eps,
           last_value(book_value_per_share IGNORE NULLS) OVER w AS book_value_per_share,
           last_value(tangible_book_value_per_share IGNORE NULLS) OVER w AS tangible_book_value_per_share,
           last_value(operating_cash_flow_per_share IGNORE NULLS) OVER w AS operating_cash_flow_per_share,
           last_value(free_cash_flow_per_share IGNORE NULLS) OVER w AS free_cash_flow_per_share,
           last_value(revenue_per_share IGNORE NULLS) OVER w AS revenue_per_share,
           NULL AS _y
    FROM stacked WINDOW w AS (PARTITION BY symbol ORDER BY date, is_price
                              ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
)
SELECT symbol, date,
       ttm_eps / nullif(adj_close, 0) AS value_earnings_yield,
       fy1_eps / nullif(adj_close, 0) AS value_earnings_yield_fy_1,
       fy2_eps / nullif(adj_close, 0) AS value_earnings_yield_fy_2,
       book_value_per_share / nullif(adj_close, 0) AS value_book_price,
       tangible_book_value_per_share / nullif(adj_close, 0) AS value_tangible_book_price,
       operating_cash_flow_per_share / nullif(adj_close, 0) AS value_operating_cf_yield,
       free_cash_flow_per_share / nullif(adj_close, 0) AS value_free_cash_flow_yield,
       revenue_per_share / nullif(adj_close, 0) AS value_sales_price
FROM filled WHERE is_price = 1
