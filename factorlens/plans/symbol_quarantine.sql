-- Symbols that must not be scored, with their reasons.
WITH deliveries AS (
    SELECT symbol, retrieved_at, delivery_id FROM price_history GROUP BY ALL
), latest AS (
    SELECT symbol, arg_max(delivery_id, (retrieved_at, delivery_id)) AS delivery_id
    FROM deliveries GROUP BY symbol
), clean AS (
    SELECT DISTINCT p.symbol, p.date, p.adj_close
    FROM price_history p JOIN latest l ON p.symbol = l.symbol AND p.delivery_id = l.delivery_id
    WHERE p.date >= DATE '1900-01-01' AND isfinite(p.adj_close)
), latest_rows AS (
    SELECT DISTINCT p.symbol, p.date, CASE WHEN isfinite(p.adj_close) THEN p.adj_close END AS adj_close
    FROM price_history p JOIN latest l ON p.symbol = l.symbol AND p.delivery_id = l.delivery_id
    WHERE p.date >= DATE '1900-01-01'
), members_now AS (
    SELECT DISTINCT symbol FROM members WHERE retrieved_date = (SELECT max(retrieved_date) FROM members)
), dup AS (
    SELECT symbol FROM (SELECT DISTINCT symbol, date, CASE WHEN isfinite(book_value_per_share) THEN book_value_per_share END AS book_value_per_share, CASE WHEN isfinite(tangible_book_value_per_share) THEN tangible_book_value_per_share END AS tangible_book_value_per_share, CASE WHEN isfinite(operating_cash_flow_per_share) THEN operating_cash_flow_per_share END AS operating_cash_flow_per_share, CASE WHEN isfinite(free_cash_flow_per_share) THEN free_cash_flow_per_share END AS free_cash_flow_per_share, CASE WHEN isfinite(revenue_per_share) THEN revenue_per_share END AS revenue_per_share, CASE WHEN isfinite(roe) THEN roe END AS roe, CASE WHEN isfinite(roic) THEN roic END AS roic, CASE WHEN isfinite(return_on_tangible_assets) THEN return_on_tangible_assets END AS return_on_tangible_assets, CASE WHEN isfinite(current_ratio) THEN current_ratio END AS current_ratio, CASE WHEN isfinite(dividend_yield) THEN dividend_yield END AS dividend_yield, CASE WHEN isfinite(debt_to_equity) THEN debt_to_equity END AS debt_to_equity, CASE WHEN isfinite(receivables_turnover) THEN receivables_turnover END AS receivables_turnover, CASE WHEN isfinite(net_income_per_share) THEN net_income_per_share END AS net_income_per_share, NULL AS _pad FROM key_metrics) GROUP BY symbol, date HAVING count(*) > 1
    UNION
    SELECT symbol FROM (SELECT DISTINCT symbol, date, CASE WHEN isfinite(quick_ratio) THEN quick_ratio END AS quick_ratio, CASE WHEN isfinite(asset_turnover) THEN asset_turnover END AS asset_turnover, CASE WHEN isfinite(gross_profit_margin) THEN gross_profit_margin END AS gross_profit_margin, CASE WHEN isfinite(operating_profit_margin) THEN operating_profit_margin END AS operating_profit_margin, CASE WHEN isfinite(net_profit_margin) THEN net_profit_margin END AS net_profit_margin, NULL AS _pad FROM ratios) GROUP BY symbol, date HAVING count(*) > 1
    UNION
    SELECT symbol FROM (SELECT DISTINCT symbol, date, CASE WHEN isfinite(capital_expenditure) THEN capital_expenditure END AS capital_expenditure, CASE WHEN isfinite(operating_cash_flow) THEN operating_cash_flow END AS operating_cash_flow, CASE WHEN isfinite(net_cash_used_for_investing_activites) THEN net_cash_used_for_investing_activites END AS net_cash_used_for_investing_activites, CASE WHEN isfinite(free_cash_flow) THEN free_cash_flow END AS free_cash_flow, NULL AS _pad FROM cash_flows) GROUP BY symbol, date HAVING count(*) > 1
    UNION
    SELECT symbol FROM (SELECT DISTINCT symbol, date, CASE WHEN isfinite(short_term_debt) THEN short_term_debt END AS short_term_debt, CASE WHEN isfinite(long_term_debt) THEN long_term_debt END AS long_term_debt, CASE WHEN isfinite(capital_lease_obligations) THEN capital_lease_obligations END AS capital_lease_obligations, CASE WHEN isfinite(total_equity) THEN total_equity END AS total_equity, CASE WHEN isfinite(cash_and_short_term_investments) THEN cash_and_short_term_investments END AS cash_and_short_term_investments, CASE WHEN isfinite(total_assets) THEN total_assets END AS total_assets, CASE WHEN isfinite(total_current_assets) THEN total_current_assets END AS total_current_assets, CASE WHEN isfinite(total_current_liabilities) THEN total_current_liabilities END AS total_current_liabilities, CASE WHEN isfinite(total_stockholders_equity) THEN total_stockholders_equity END AS total_stockholders_equity, CASE WHEN isfinite(total_debt) THEN total_debt END AS total_debt, CASE WHEN isfinite(net_debt) THEN net_debt END AS net_debt, NULL AS _pad FROM balance_sheets) GROUP BY symbol, date HAVING count(*) > 1
    UNION
    SELECT symbol FROM (SELECT DISTINCT symbol, date, CASE WHEN isfinite(revenue) THEN revenue END AS revenue, CASE WHEN isfinite(gross_profit) THEN gross_profit END AS gross_profit, CASE WHEN isfinite(operating_income) THEN operating_income END AS operating_income, CASE WHEN isfinite(net_income) THEN net_income END AS net_income, CASE WHEN isfinite(eps) THEN eps END AS eps, weighted_average_shs_out, NULL AS _pad FROM income_statements) GROUP BY symbol, date HAVING count(*) > 1
    UNION
    SELECT symbol FROM (SELECT DISTINCT symbol, date, CASE WHEN isfinite(eps) THEN eps END AS eps, CASE WHEN isfinite(eps_estimated) THEN eps_estimated END AS eps_estimated, CASE WHEN isfinite(revenue) THEN revenue END AS revenue, CASE WHEN isfinite(revenue_estimated) THEN revenue_estimated END AS revenue_estimated, NULL AS _pad FROM earnings_reports) GROUP BY symbol, date HAVING count(*) > 1
    UNION
    SELECT symbol FROM (SELECT DISTINCT symbol, date, CASE WHEN isfinite(estimated_revenue_low) THEN estimated_revenue_low END AS estimated_revenue_low, CASE WHEN isfinite(estimated_revenue_high) THEN estimated_revenue_high END AS estimated_revenue_high, CASE WHEN isfinite(estimated_revenue_avg) THEN estimated_revenue_avg END AS estimated_revenue_avg, CASE WHEN isfinite(estimated_eps_avg) THEN estimated_eps_avg END AS estimated_eps_avg, CASE WHEN isfinite(estimated_eps_high) THEN estimated_eps_high END AS estimated_eps_high, CASE WHEN isfinite(estimated_eps_low) THEN estimated_eps_low END AS estimated_eps_low, number_analyst_estimated_revenue, number_analysts_estimated_eps, NULL AS _pad FROM analyst_estimates) GROUP BY symbol, date HAVING count(*) > 1
    UNION
    SELECT symbol FROM (SELECT DISTINCT symbol, filing_date, cik, employee_count, NULL AS _pad FROM employee_filings) GROUP BY symbol, filing_date HAVING count(*) > 1
)
SELECT symbol, 'no_prices' AS reason FROM members_now
WHERE symbol NOT IN (SELECT symbol FROM latest_rows WHERE adj_close IS NOT NULL)
UNION
SELECT DISTINCT symbol, 'nonpositive_price' FROM latest_rows WHERE adj_close <= 0
UNION
SELECT DISTINCT symbol, 'duplicate_key' FROM dup
