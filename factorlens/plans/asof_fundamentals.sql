-- Every clean price row with the latest non-null value of each key-metrics column dated on
-- or before it.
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
), stacked AS (
    SELECT symbol, date, adj_close, 1 AS is_price, NULL::DOUBLE AS book_value_per_share, NULL::DOUBLE AS tangible_book_value_per_share, NULL::DOUBLE AS operating_cash_flow_per_share, NULL::DOUBLE AS free_cash_flow_per_share, NULL::DOUBLE AS revenue_per_share, NULL::DOUBLE AS roe, NULL::DOUBLE AS roic, NULL::DOUBLE AS return_on_tangible_assets, NULL::DOUBLE AS current_ratio, NULL::DOUBLE AS dividend_yield, NULL::DOUBLE AS debt_to_equity, NULL::DOUBLE AS receivables_turnover, NULL::DOUBLE AS net_income_per_share, NULL AS _x FROM clean
    UNION ALL BY NAME
    SELECT symbol, date, NULL AS adj_close, 0 AS is_price, book_value_per_share, tangible_book_value_per_share, operating_cash_flow_per_share, free_cash_flow_per_share, revenue_per_share, roe, roic, return_on_tangible_assets, current_ratio, dividend_yield, debt_to_equity, receivables_turnover, net_income_per_share, NULL AS _x FROM km_clean
), filled AS (
    SELECT symbol, date, adj_close, is_price,
           last_value(book_value_per_share IGNORE NULLS) OVER w AS book_value_per_share,
           last_value(tangible_book_value_per_share IGNORE NULLS) OVER w AS tangible_book_value_per_share,
           last_value(operating_cash_flow_per_share IGNORE NULLS) OVER w AS operating_cash_flow_per_share,
           last_value(free_cash_flow_per_share IGNORE NULLS) OVER w AS free_cash_flow_per_share,
           last_value(revenue_per_share IGNORE NULLS) OVER w AS revenue_per_share,
           last_value(roe IGNORE NULLS) OVER w AS roe,
           last_value(roic IGNORE NULLS) OVER w AS roic,
           last_value(return_on_tangible_assets IGNORE NULLS) OVER w AS return_on_tangible_assets,
           last_value(current_ratio IGNORE NULLS) OVER w AS current_ratio,
           last_value(dividend_yield IGNORE NULLS) OVER w AS dividend_yield,
           last_value(debt_to_equity IGNORE NULLS) OVER w AS debt_to_equity,
           last_value(receivables_turnover IGNORE NULLS) OVER w AS receivables_turnover,
           last_value(net_income_per_share IGNORE NULLS) OVER w AS net_income_per_share,
           NULL AS _y
    FROM stacked WINDOW w AS (PARTITION BY symbol ORDER BY date, is_price
                              ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
)
SELECT symbol, date, adj_close, book_value_per_share, tangible_book_value_per_share, operating_cash_flow_per_share, free_cash_flow_per_share, revenue_per_share, roe, roic, return_on_tangible_assets, current_ratio, dividend_yield, debt_to_equity, receivables_turnover, net_income_per_share FROM filled WHERE is_price = 1
