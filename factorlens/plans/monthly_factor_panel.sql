-- The monthly panel of 36 factors for every priced, unquarantined symbol, stamped with
-- 2027-01-08 12:00 UTC.  Every factor takes the latest non-null value of its source dated
-- on or before the daily row; the last daily row of each month is kept.
WITH RECURSIVE deliveries AS (
    SELECT symbol, retrieved_at, delivery_id FROM price_history GROUP BY ALL
), latest AS (
    SELECT symbol, arg_max(delivery_id, (retrieved_at, delivery_id)) AS delivery_id
    FROM deliveries GROUP BY symbol
), latest_rows AS (
    SELECT DISTINCT p.symbol, p.date, CASE WHEN isfinite(p.adj_close) THEN p.adj_close END AS adj_close
    FROM price_history p JOIN latest l ON p.symbol = l.symbol AND p.delivery_id = l.delivery_id
    WHERE p.date >= DATE '1900-01-01'
), km AS (
    SELECT DISTINCT symbol, date AS date, CASE WHEN isfinite(book_value_per_share) THEN book_value_per_share END AS book_value_per_share, CASE WHEN isfinite(tangible_book_value_per_share) THEN tangible_book_value_per_share END AS tangible_book_value_per_share, CASE WHEN isfinite(operating_cash_flow_per_share) THEN operating_cash_flow_per_share END AS operating_cash_flow_per_share, CASE WHEN isfinite(free_cash_flow_per_share) THEN free_cash_flow_per_share END AS free_cash_flow_per_share, CASE WHEN isfinite(revenue_per_share) THEN revenue_per_share END AS revenue_per_share, CASE WHEN isfinite(roe) THEN roe END AS roe, CASE WHEN isfinite(roic) THEN roic END AS roic, CASE WHEN isfinite(return_on_tangible_assets) THEN return_on_tangible_assets END AS return_on_tangible_assets, CASE WHEN isfinite(current_ratio) THEN current_ratio END AS current_ratio, CASE WHEN isfinite(dividend_yield) THEN dividend_yield END AS dividend_yield, CASE WHEN isfinite(debt_to_equity) THEN debt_to_equity END AS debt_to_equity, CASE WHEN isfinite(receivables_turnover) THEN receivables_turnover END AS receivables_turnover, CASE WHEN isfinite(net_income_per_share) THEN net_income_per_share END AS net_income_per_share, NULL AS _pad FROM key_metrics
), km_bad AS (
    SELECT symbol FROM km GROUP BY symbol, date HAVING count(*) > 1
), km_clean AS (
    SELECT * FROM km WHERE symbol NOT IN (SELECT symbol FROM km_bad)
), rt AS (
    SELECT DISTINCT symbol, date AS date, CASE WHEN isfinite(quick_ratio) THEN quick_ratio END AS quick_ratio, CASE WHEN isfinite(asset_turnover) THEN asset_turnover END AS asset_turnover, CASE WHEN isfinite(gross_profit_margin) THEN gross_profit_margin END AS gross_profit_margin, CASE WHEN isfinite(operating_profit_margin) THEN operating_profit_margin END AS operating_profit_margin, CASE WHEN isfinite(net_profit_margin) THEN net_profit_margin END AS net_profit_margin, NULL AS _pad FROM ratios
), rt_bad AS (
    SELECT symbol FROM rt GROUP BY symbol, date HAVING count(*) > 1
), rt_clean AS (
    SELECT * FROM rt WHERE symbol NOT IN (SELECT symbol FROM rt_bad)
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
inc AS (
    SELECT DISTINCT symbol, date AS date, CASE WHEN isfinite(revenue) THEN revenue END AS revenue, CASE WHEN isfinite(gross_profit) THEN gross_profit END AS gross_profit, CASE WHEN isfinite(operating_income) THEN operating_income END AS operating_income, CASE WHEN isfinite(net_income) THEN net_income END AS net_income, CASE WHEN isfinite(eps) THEN eps END AS eps, weighted_average_shs_out, NULL AS _pad FROM income_statements
), inc_bad AS (
    SELECT symbol FROM inc GROUP BY symbol, date HAVING count(*) > 1
), inc_clean AS (
    SELECT * FROM inc WHERE symbol NOT IN (SELECT symbol FROM inc_bad)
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
), emp AS (
    SELECT DISTINCT symbol, filing_date AS date, cik, employee_count, NULL AS _pad FROM employee_filings
), emp_bad AS (
    SELECT symbol FROM emp GROUP BY symbol, date HAVING count(*) > 1
), emp_clean AS (
    SELECT * FROM emp WHERE symbol NOT IN (SELECT symbol FROM emp_bad)
),
members_now AS (
    SELECT DISTINCT symbol FROM members WHERE retrieved_date = (SELECT max(retrieved_date) FROM members)
), quarantined AS (
    SELECT symbol FROM members_now WHERE symbol NOT IN (SELECT symbol FROM latest_rows WHERE adj_close IS NOT NULL)
    UNION SELECT symbol FROM latest_rows WHERE adj_close <= 0
    UNION SELECT symbol FROM km_bad UNION SELECT symbol FROM rt_bad UNION SELECT symbol FROM cf_bad
    UNION SELECT symbol FROM bs_bad UNION SELECT symbol FROM inc_bad UNION SELECT symbol FROM er_bad
    UNION SELECT symbol FROM est_bad UNION SELECT symbol FROM emp_bad
), daily AS (
    SELECT symbol, date, adj_close FROM latest_rows
    WHERE adj_close IS NOT NULL AND symbol NOT IN (SELECT symbol FROM quarantined)
), market AS (
    SELECT DISTINCT date, CASE WHEN isfinite(adj_close) THEN adj_close END AS adj_close
    FROM index_levels WHERE collected_date = (SELECT max(collected_date) FROM index_levels)
), numbered AS (
    SELECT c.symbol, c.date, c.adj_close, row_number() OVER w AS rn,
           greatest(c.adj_close - lag(c.adj_close) OVER w, 0) AS gain,
           greatest(lag(c.adj_close) OVER w - c.adj_close, 0) AS loss,
           c.adj_close / nullif(lag(c.adj_close) OVER w, 0) - 1 AS ret,
           m.adj_close / nullif(lag(m.adj_close) OVER w, 0) - 1 AS market_ret,
           lag(c.adj_close, 28) OVER w AS p28, lag(c.adj_close, 336) OVER w AS p336
    FROM daily c LEFT JOIN market m ON c.date = m.date
    WINDOW w AS (PARTITION BY c.symbol ORDER BY c.date)
), seeds AS (
    SELECT symbol, n, n + 1 AS rn,
           avg(gain) FILTER (WHERE rn BETWEEN 2 AND n + 1) AS u,
           avg(loss) FILTER (WHERE rn BETWEEN 2 AND n + 1) AS d, max(rn) AS last_rn
    FROM numbered, (VALUES (84), (336)) AS lengths(n)
    GROUP BY symbol, n HAVING max(rn) >= n + 1
), smoothed(symbol, n, rn, u, d, last_rn) AS (
    SELECT symbol, n, rn, u, d, last_rn FROM seeds
    UNION ALL
    SELECT s.symbol, s.n, s.rn + 1, s.u + (x.gain - s.u) / s.n, s.d + (x.loss - s.d) / s.n, s.last_rn
    FROM smoothed s JOIN numbered x ON x.symbol = s.symbol AND x.rn = s.rn + 1
    WHERE s.rn < s.last_rn
), rsi AS (
    SELECT symbol, rn,
           max(CASE WHEN n = 84 AND u + d > 0 THEN 100 * u / (u + d) END)
         - max(CASE WHEN n = 336 AND u + d > 0 THEN 100 * u / (u + d) END) AS market_lt_st_rsi
    FROM smoothed GROUP BY symbol, rn
), masked AS (
    SELECT *,
           CASE WHEN ret IS NOT NULL AND market_ret >= 0 THEN ret END AS ux,
           CASE WHEN ret IS NOT NULL AND market_ret >= 0 THEN market_ret END AS uy,
           CASE WHEN ret IS NOT NULL AND market_ret <= 0 THEN ret END AS dx,
           CASE WHEN ret IS NOT NULL AND market_ret <= 0 THEN market_ret END AS dy
    FROM numbered
), framed AS (
    SELECT symbol, date, adj_close, rn, p28, p336,
           stddev_samp(adj_close) OVER (w ROWS BETWEEN 335 PRECEDING AND CURRENT ROW) AS sd336,
           max(adj_close) OVER (w ROWS BETWEEN 299 PRECEDING AND CURRENT ROW) AS high300,
           covar_samp(ux, uy) OVER b AS ucov, stddev_samp(ux) OVER b AS usx, stddev_samp(uy) OVER b AS usy,
           covar_samp(dx, dy) OVER b AS dcov, stddev_samp(dx) OVER b AS dsx, stddev_samp(dy) OVER b AS dsy
    FROM masked
    WINDOW w AS (PARTITION BY symbol ORDER BY date),
           b AS (PARTITION BY symbol ORDER BY date ROWS BETWEEN 254 PRECEDING AND CURRENT ROW)
), market_factors AS (
    SELECT f.symbol, f.date, f.adj_close,
           CASE WHEN f.rn >= 336 THEN f.sd336 END AS market_1_y_volatility,
           (f.adj_close / nullif(f.p336, 0) - 1) - (f.adj_close / nullif(f.p28, 0) - 1) AS market_lt_st_momentum,
           r.market_lt_st_rsi,
           CASE WHEN f.rn >= 300 THEN sqrt(abs(100 * (f.adj_close - f.high300) / nullif(f.high300, 0) / 300)) END
               AS market_lt_ulcer_index,
           CASE WHEN f.rn >= 255 AND usx >= 1e-12 AND usy >= 1e-12 AND dsx >= 1e-12 AND dsy >= 1e-12
                THEN ucov / (usx * usy) - dcov / (dsx * dsy) END AS market_up_down_beta
    FROM framed f LEFT JOIN rsi r ON f.symbol = r.symbol AND f.rn = r.rn
), ttm AS (
    SELECT symbol, date, CASE WHEN count(eps) OVER f = 4 THEN sum(eps) OVER f END AS ttm_eps
    FROM er_clean WINDOW f AS (PARTITION BY symbol ORDER BY date ROWS BETWEEN 3 PRECEDING AND CURRENT ROW)
), est_g AS (
    SELECT symbol, date,
           lead(estimated_eps_avg, 1) OVER w AS fy1_eps, lead(estimated_eps_avg, 2) OVER w AS fy2_eps,
           estimated_eps_avg / nullif(lag(estimated_eps_avg) OVER w, 0) - 1 AS ge,
           estimated_revenue_avg / nullif(lag(estimated_revenue_avg) OVER w, 0) - 1 AS gr
    FROM est_clean WINDOW w AS (PARTITION BY symbol ORDER BY date)
), estimates AS (
    SELECT symbol, date, fy1_eps, fy2_eps,
           CASE WHEN count(ge) OVER f = 5 THEN avg(ge) OVER f END AS growth_ltg,
           CASE WHEN count(gr) OVER f = 5 THEN avg(gr) OVER f END AS growth_predicted_sales_growth
    FROM est_g WINDOW f AS (PARTITION BY symbol ORDER BY date ROWS BETWEEN 4 PRECEDING AND CURRENT ROW)
), quality AS (
    SELECT symbol, date,
           CASE WHEN count(b) OVER f = 12 THEN stddev_samp(b) OVER f END AS quality_net_profit_variability,
           CASE WHEN count(a) OVER f = 12 THEN quantile_cont(a, 0.5) OVER f END AS quality_cash_flow_variability
    FROM (SELECT symbol, date,
                 operating_cash_flow_per_share / nullif(net_income_per_share, 0) AS a,
                 net_income_per_share / nullif(revenue_per_share, 0) AS b FROM km_clean)
    WINDOW f AS (PARTITION BY symbol ORDER BY date ROWS BETWEEN 11 PRECEDING AND CURRENT ROW)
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
), yield_inputs AS (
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
    FROM (
        SELECT symbol, date, adj_close, 1 AS is_price FROM daily
        UNION ALL BY NAME SELECT symbol, date, 0 AS is_price, ttm_eps FROM ttm
        UNION ALL BY NAME SELECT symbol, date, 0 AS is_price, fy1_eps, fy2_eps FROM estimates
        UNION ALL BY NAME SELECT symbol, date, 0 AS is_price, book_value_per_share, tangible_book_value_per_share,
            operating_cash_flow_per_share, free_cash_flow_per_share, revenue_per_share FROM km_clean
    ) WINDOW w AS (PARTITION BY symbol ORDER BY date, is_price ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
), yields AS (
    SELECT symbol, date,
           ttm_eps / nullif(adj_close, 0) AS value_earnings_yield,
           fy1_eps / nullif(adj_close, 0) AS value_earnings_yield_fy_1,
           fy2_eps / nullif(adj_close, 0) AS value_earnings_yield_fy_2,
           book_value_per_share / nullif(adj_close, 0) AS value_book_price,
           tangible_book_value_per_share / nullif(adj_close, 0) AS value_tangible_book_price,
           operating_cash_flow_per_share / nullif(adj_close, 0) AS value_operating_cf_yield,
           free_cash_flow_per_share / nullif(adj_close, 0) AS value_free_cash_flow_yield,
           revenue_per_share / nullif(adj_close, 0) AS value_sales_price
    FROM yield_inputs WHERE is_price = 1
), efficiency_inputs AS (
    SELECT symbol, date, is_price,
           last_value(revenue IGNORE NULLS) OVER w AS revenue,
           last_value(total_stockholders_equity IGNORE NULLS) OVER w AS total_stockholders_equity,
           last_value(free_cash_flow IGNORE NULLS) OVER w AS free_cash_flow,
           last_value(employee_count IGNORE NULLS) OVER w AS employee_count,
           NULL AS _y
    FROM (
        SELECT symbol, date, 1 AS is_price FROM daily
        UNION ALL BY NAME SELECT symbol, date, 0 AS is_price, revenue FROM inc_clean
        UNION ALL BY NAME SELECT symbol, date, 0 AS is_price, total_stockholders_equity, free_cash_flow FROM stm
        UNION ALL BY NAME SELECT symbol, date, 0 AS is_price, CAST(employee_count AS DOUBLE) AS employee_count FROM emp_clean
    ) WINDOW w AS (PARTITION BY symbol ORDER BY date, is_price ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
), efficiency AS (
    SELECT symbol, date,
           revenue / nullif(total_stockholders_equity, 0) AS efficiency_equity_turnover,
           free_cash_flow / nullif(employee_count, 0) AS efficiency_cash_flow_employee
    FROM efficiency_inputs WHERE is_price = 1
), daily_sources AS (
    SELECT m.*, y.* EXCLUDE (symbol, date), e.* EXCLUDE (symbol, date), 1 AS is_price
    FROM market_factors m
    JOIN yields y ON m.symbol = y.symbol AND m.date = y.date
    JOIN efficiency e ON m.symbol = e.symbol AND m.date = e.date
), stacked AS (
    SELECT * FROM daily_sources
    UNION ALL BY NAME SELECT symbol, date, 0 AS is_price, solvency_cash_flow_coverage, solvency_capex_assets,
        solvency_debt_capital, solvency_financial_leverage, growth_cfi_invested_capital FROM stm
    UNION ALL BY NAME SELECT symbol, date, 0 AS is_price, growth_ltg, growth_predicted_sales_growth FROM estimates
    UNION ALL BY NAME SELECT symbol, date, 0 AS is_price, quality_net_profit_variability,
        quality_cash_flow_variability FROM quality
    UNION ALL BY NAME SELECT symbol, date, 0 AS is_price, dividend_yield AS value_dividend_yield,
        roe AS profitability_roe, return_on_tangible_assets AS profitability_roa, roic AS profitability_roic,
        current_ratio AS solvency_current_ratio, debt_to_equity AS solvency_debt_equity,
        receivables_turnover AS efficiency_receivables_turnover FROM km_clean
    UNION ALL BY NAME SELECT symbol, date, 0 AS is_price, gross_profit_margin AS profitability_gross_margin,
        operating_profit_margin AS profitability_operating_margin, net_profit_margin AS profitability_net_margin,
        quick_ratio AS solvency_quick_ratio, asset_turnover AS efficiency_asset_turnover FROM rt_clean
), filled AS (
    SELECT symbol, date, adj_close, is_price,
           last_value(market_1_y_volatility IGNORE NULLS) OVER w AS market_1_y_volatility,
           last_value(market_lt_st_momentum IGNORE NULLS) OVER w AS market_lt_st_momentum,
           last_value(market_lt_st_rsi IGNORE NULLS) OVER w AS market_lt_st_rsi,
           last_value(market_lt_ulcer_index IGNORE NULLS) OVER w AS market_lt_ulcer_index,
           last_value(market_up_down_beta IGNORE NULLS) OVER w AS market_up_down_beta,
           last_value(value_earnings_yield IGNORE NULLS) OVER w AS value_earnings_yield,
           last_value(value_earnings_yield_fy_1 IGNORE NULLS) OVER w AS value_earnings_yield_fy_1,
           last_value(value_earnings_yield_fy_2 IGNORE NULLS) OVER w AS value_earnings_yield_fy_2,
           last_value(value_dividend_yield IGNORE NULLS) OVER w AS value_dividend_yield,
           last_value(value_book_price IGNORE NULLS) OVER w AS value_book_price,
           last_value(value_tangible_book_price IGNORE NULLS) OVER w AS value_tangible_book_price,
           last_value(value_operating_cf_yield IGNORE NULLS) OVER w AS value_operating_cf_yield,
           last_value(value_free_cash_flow_yield IGNORE NULLS) OVER w AS value_free_cash_flow_yield,
           last_value(value_sales_price IGNORE NULLS) OVER w AS value_sales_price,
           last_value(profitability_roe IGNORE NULLS) OVER w AS profitability_roe,
           last_value(profitability_roa IGNORE NULLS) OVER w AS profitability_roa,
           last_value(profitability_roic IGNORE NULLS) OVER w AS profitability_roic,
           last_value(profitability_gross_margin IGNORE NULLS) OVER w AS profitability_gross_margin,
           last_value(profitability_operating_margin IGNORE NULLS) OVER w AS profitability_operating_margin,
           last_value(profitability_net_margin IGNORE NULLS) OVER w AS profitability_net_margin,
           last_value(solvency_current_ratio IGNORE NULLS) OVER w AS solvency_current_ratio,
           last_value(solvency_quick_ratio IGNORE NULLS) OVER w AS solvency_quick_ratio,
           last_value(solvency_cash_flow_coverage IGNORE NULLS) OVER w AS solvency_cash_flow_coverage,
           last_value(solvency_capex_assets IGNORE NULLS) OVER w AS solvency_capex_assets,
           last_value(solvency_debt_capital IGNORE NULLS) OVER w AS solvency_debt_capital,
           last_value(solvency_debt_equity IGNORE NULLS) OVER w AS solvency_debt_equity,
           last_value(solvency_financial_leverage IGNORE NULLS) OVER w AS solvency_financial_leverage,
           last_value(growth_cfi_invested_capital IGNORE NULLS) OVER w AS growth_cfi_invested_capital,
           last_value(growth_ltg IGNORE NULLS) OVER w AS growth_ltg,
           last_value(growth_predicted_sales_growth IGNORE NULLS) OVER w AS growth_predicted_sales_growth,
           last_value(quality_net_profit_variability IGNORE NULLS) OVER w AS quality_net_profit_variability,
           last_value(quality_cash_flow_variability IGNORE NULLS) OVER w AS quality_cash_flow_variability,
           last_value(efficiency_asset_turnover IGNORE NULLS) OVER w AS efficiency_asset_turnover,
           last_value(efficiency_equity_turnover IGNORE NULLS) OVER w AS efficiency_equity_turnover,
           last_value(efficiency_receivables_turnover IGNORE NULLS) OVER w AS efficiency_receivables_turnover,
           last_value(efficiency_cash_flow_employee IGNORE NULLS) OVER w AS efficiency_cash_flow_employee,
           NULL AS _y
    FROM stacked WINDOW w AS (PARTITION BY symbol ORDER BY date, is_price ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
), month_ends AS (
    SELECT *, row_number() OVER (PARTITION BY symbol, date_trunc('month', date) ORDER BY date DESC) AS k
    FROM filled WHERE is_price = 1
)
SELECT CAST('2027-01-08' AS DATE) AS retrieved_sys_date, TIMESTAMPTZ '2027-01-08 12:00:00+00' AS retrieved_date,
       CAST(date_trunc('month', date) + INTERVAL 1 MONTH AS DATE) AS date, symbol, adj_close,
       market_1_y_volatility, market_lt_st_momentum, market_lt_st_rsi, market_lt_ulcer_index, market_up_down_beta, value_earnings_yield, value_earnings_yield_fy_1, value_earnings_yield_fy_2, value_dividend_yield, value_book_price, value_tangible_book_price, value_operating_cf_yield, value_free_cash_flow_yield, value_sales_price, profitability_roe, profitability_roa, profitability_roic, profitability_gross_margin, profitability_operating_margin, profitability_net_margin, solvency_current_ratio, solvency_quick_ratio, solvency_cash_flow_coverage, solvency_capex_assets, solvency_debt_capital, solvency_debt_equity, solvency_financial_leverage, growth_cfi_invested_capital, growth_ltg, growth_predicted_sales_growth, quality_net_profit_variability, quality_cash_flow_variability, efficiency_asset_turnover, efficiency_equity_turnover, efficiency_receivables_turnover, efficiency_cash_flow_employee
FROM month_ends WHERE k = 1
