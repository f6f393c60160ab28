-- Piotroski's nine points of each quarter with all three statements.
WITH i AS (
    SELECT DISTINCT symbol, date, CASE WHEN isfinite(revenue) THEN revenue END AS revenue,
           CASE WHEN isfinite(gross_profit) THEN gross_profit END AS gross_profit,
           CASE WHEN isfinite(operating_income) THEN operating_income END AS operating_income,
           CASE WHEN isfinite(net_income) THEN net_income END AS net_income,
           CASE WHEN isfinite(eps) THEN eps END AS eps, weighted_average_shs_out
    FROM income_statements
), c AS (
    SELECT DISTINCT symbol, date, CASE WHEN isfinite(capital_expenditure) THEN capital_expenditure END AS a,
           CASE WHEN isfinite(operating_cash_flow) THEN operating_cash_flow END AS operating_cash_flow,
           CASE WHEN isfinite(net_cash_used_for_investing_activites) THEN net_cash_used_for_investing_activites END AS b,
           CASE WHEN isfinite(free_cash_flow) THEN free_cash_flow END AS d
    FROM cash_flows
), s AS (
    SELECT DISTINCT symbol, date,
           CASE WHEN isfinite(COLUMNS(* EXCLUDE (symbol, date, period, reported_currency, filing_date)))
                THEN COLUMNS(* EXCLUDE (symbol, date, period, reported_currency, filing_date)) END
    FROM balance_sheets
), q AS (
    SELECT symbol, date, net_income AS ni, operating_cash_flow AS cf, weighted_average_shs_out AS shares,
           net_income / nullif(total_assets, 0) AS roa, long_term_debt / nullif(total_assets, 0) AS debt,
           total_current_assets / nullif(total_current_liabilities, 0) AS liquidity,
           gross_profit / nullif(revenue, 0) AS margin, revenue / nullif(total_assets, 0) AS turnover
    FROM i JOIN c USING (symbol, date) JOIN s USING (symbol, date)
    WHERE symbol NOT IN (SELECT symbol FROM i GROUP BY symbol, date HAVING count(*) > 1)
      AND symbol NOT IN (SELECT symbol FROM c GROUP BY symbol, date HAVING count(*) > 1)
      AND symbol NOT IN (SELECT symbol FROM s GROUP BY symbol, date HAVING count(*) > 1)
), pairs AS (
    SELECT q.*, p.roa AS p_roa, p.debt AS p_debt, p.liquidity AS p_liquidity, p.shares AS p_shares,
           p.margin AS p_margin, p.turnover AS p_turnover
    FROM q LEFT JOIN q p ON p.symbol = q.symbol AND q.date - p.date BETWEEN 360 AND 370
    QUALIFY row_number() OVER (PARTITION BY q.symbol, q.date ORDER BY p.date DESC NULLS LAST) = 1
), points AS (
    SELECT symbol, date, CAST(ni > 0 AS BIGINT) AS profitable, CAST(cf > 0 AS BIGINT) AS cash_positive,
           CAST(roa > p_roa AS BIGINT) AS roa_up, CAST(cf > ni AS BIGINT) AS cash_above_income,
           CAST(debt < p_debt AS BIGINT) AS debt_down, CAST(liquidity > p_liquidity AS BIGINT) AS liquidity_up,
           CAST(shares <= p_shares AS BIGINT) AS no_dilution, CAST(margin > p_margin AS BIGINT) AS margin_up,
           CAST(turnover > p_turnover AS BIGINT) AS turnover_up
    FROM pairs
)
SELECT *, profitable + cash_positive + roa_up + cash_above_income + debt_down + liquidity_up + no_dilution
          + margin_up + turnover_up AS score
FROM points
