-- Solvency and investment ratios of each cash-flow statement with its same-date balance sheet.
WITH cf AS (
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
), stm AS (
    SELECT c.symbol, c.date,
           c.operating_cash_flow / nullif(b.total_debt, 0) AS solvency_cash_flow_coverage,
           c.capital_expenditure / nullif(b.total_assets, 0) AS solvency_capex_assets,
           b.total_debt / nullif(b.total_current_assets - b.total_current_liabilities, 0) AS solvency_debt_capital,
           b.total_debt / nullif(b.total_stockholders_equity, 0) AS solvency_financial_leverage,
           -c.net_cash_used_for_investing_activites / nullif(b.short_term_debt + b.long_term_debt
               + b.capital_lease_obligations + b.total_equity + b.cash_and_short_term_investments, 0)
               AS growth_cfi_invested_capital,
           b.total_stockholders_equity, c.free_cash_flow
    FROM cf_clean c LEFT JOIN bs_clean b ON c.symbol = b.symbol AND c.date = b.date
)
SELECT * FROM stm
