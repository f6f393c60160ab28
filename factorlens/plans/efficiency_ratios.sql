-- Equity turnover and free cash flow per employee from operands carried to each price row.
WITH deliveries AS (
    SELECT symbol, retrieved_at, delivery_id FROM price_history GROUP BY ALL
), latest AS (
    SELECT symbol, arg_max(delivery_id, (retrieved_at, delivery_id)) AS delivery_id
    FROM deliveries GROUP BY symbol
), clean AS (
    SELECT DISTINCT p.symbol, p.date, p.adj_close
    FROM price_history p JOIN latest l ON p.symbol = l.symbol AND p.delivery_id = l.delivery_id
    WHERE p.date >= DATE '1900-01-01' AND isfinite(p.adj_close)
), inc AS (
    SELECT DISTINCT symbol, date AS date, CASE WHEN isfinite(revenue) THEN revenue END AS revenue, CASE WHEN isfinite(gross_profit) THEN gross_profit END AS gross_profit, CASE WHEN isfinite(operating_income) THEN operating_income END AS operating_income, CASE WHEN isfinite(net_income) THEN net_income END AS net_income, CASE WHEN isfinite(eps) THEN eps END AS eps, weighted_average_shs_out, NULL AS _pad FROM income_statements
), inc_bad AS (
    SELECT symbol FROM inc GROUP BY symbol, date HAVING count(*) > 1
), inc_clean AS (
    SELECT * FROM inc WHERE symbol NOT IN (SELECT symbol FROM inc_bad)
),
cf AS (
    SELECT DISTINCT symbol, date AS date, CASE WHEN isfinite(capital_expenditure) THEN capital_expenditure END AS capital_expenditure, CASE WHEN isfinite(operating_cash_flow) THEN operating_cash_flow END AS operating_cash_flow, CASE WHEN isfinite(net_cash_used_for_investing_activites) THEN net_cash_used_for_investing_activites END AS net_cash_used_for_investing_activites, CASE WHEN isfinite(free_cash_flow) THEN free_cash_flow END AS free_cash_flow, NULL AS _pad FROM cash_flows
), cf_bad AS (
    SELECT symbol FROM cf GROUP BY symbol, date HAVING count(*) > 1
), cf_clean AS (
    SELECT * FROM cf WHERE symbol NOT IN (SELECT symbol FROM cf_bad)
), bs AS (
    SELECT DISTINCT symbol, date AS date, CASE WHEN isfinite(short_term_debt) THEN short_term_debt END AS short_term_debt, CASE WHEN isfinite(long_term_debt) THEN long_term_debt END AS long_term_debt, CASE WHEN isfinite(capital_lease_obligations) THEN capital_lease_obligations END AS capital_lease_obligations, CASE WHEN isfinite(total_equity) THEN total_equity END AS total_equity, CASE WHEN isfinite(cash_and_short_term_investments) THEN cash_and_short_term_investments END AS cash_and_short_term_investments, CASE WHEN isfinite(total_assets) THEN total_assets END AS total_assets, CASE WHEN isfinite(total_current_assets) THEN total_current_assets END AS total_current_assets, CASE WHEN isfinite(total_current_liabilities) THEN total_current_liabilities END AS total_current_liabilities, CASE WHEN isfinite(total_stockholders_equity) THEN total_stockholders_equity END AS total_stockholders_equity, CASE WHEN isfinite(total_debt) THEN total_debt END AS total_debt, CASE WHEN isfinite(net_debt) THEN net_debt END AS net_debt, NULL AS _pad FROM balance_sheets
), bs_bad AS (
    SELECT symbol FROM bs GROUP BY symbol, date HAVING count(*) > 1
), bs_clean AS (
    SELECT * FROM bs WHERE symbol NOT IN (SELECT symbol FROM bs_bad)
),
emp AS (
    SELECT DISTINCT symbol, filing_date AS date, cik, employee_count, NULL AS _pad FROM employee_filings
), emp_bad AS (
    SELECT symbol FROM emp GROUP BY symbol, date HAVING count(*) > 1
), emp_clean AS (
    SELECT * FROM emp WHERE symbol NOT IN (SELECT symbol FROM emp_bad)
), stm AS (
    SELECT c.symbol, c.date, b.total_stockholders_equity, c.free_cash_flow
    FROM cf_clean c LEFT JOIN bs_clean b ON c.symbol = b.symbol AND c.date = b.date
), stacked AS (
    SELECT symbol, date, adj_close, 1 AS is_price FROM clean
    UNION ALL BY NAME SELECT symbol, date, 0 AS is_price, revenue FROM inc_clean
    UNION ALL BY NAME SELECT symbol, date, 0 AS is_price, total_stockholders_equity, free_cash_flow FROM stm
    UNION ALL BY NAME SELECT symbol, date, 0 AS is_price, CAST(employee_count AS DOUBLE) AS employee_count FROM emp_clean
), filled AS (
    SELECT symbol, date, is_price,
           last_value(revenue IGNORE NULLS) OVER w AS revenue,
           last_value(total_stockholders_equity IGNORE NULLS) OVER w AS total_stockholders_equity,
           last_value(free_cash_flow IGNORE NULLS) OVER w AS free_cash_flow,
           last_value(employee_count IGNORE NULLS) OVER w AS employee_count,
           NULL AS _y
    FROM stacked WINDOW w AS (PARTITION BY symbol ORDER BY date, is_price
                              ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
)
SELECT symbol, date,
       revenue / nullif(total_stockholders_equity, 0) AS efficiency_equity_turnover,
       free_cash_flow / nullif(employee_count, 0) AS efficiency_cash_flow_employee
FROM filled WHERE is_price = 1
