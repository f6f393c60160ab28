-- Forward EPS one and two rows ahead and five-row mean growth of EPS and revenue estimates.
WITH est AS (
    SELECT DISTINCT symbol, date AS date, CASE WHEN isfinite(estimated_revenue_low) THEN estimated_revenue_low END AS estimated_revenue_low, CASE WHEN isfinite(estimated_revenue_high) THEN estimated_revenue_high END AS estimated_revenue_high, CASE WHEN isfinite(estimated_revenue_avg) THEN estimated_revenue_avg END AS estimated_revenue_avg, CASE WHEN isfinite(estimated_eps_avg) THEN estimated_eps_avg END AS estimated_eps_avg, CASE WHEN isfinite(estimated_eps_high) THEN estimated_eps_high END AS estimated_eps_high, CASE WHEN isfinite(estimated_eps_low) THEN estimated_eps_low END AS estimated_eps_low, number_analyst_estimated_revenue, number_analysts_estimated_eps, NULL AS _pad FROM analyst_estimates
), est_bad AS (
    SELECT symbol FROM est GROUP BY symbol, date HAVING count(*) > 1
), est_clean AS (
    SELECT * FROM est WHERE symbol NOT IN (SELECT symbol FROM est_bad)
), g AS (
    SELECT symbol, date,
           lead(estimated_eps_avg, 1) OVER w AS fy1_eps,
           lead(estimated_eps_avg, 2) OVER w AS fy2_eps,
           estimated_eps_avg / nullif(lag(estimated_eps_avg) OVER w, 0) - 1 AS ge,
           estimated_revenue_avg / nullif(lag(estimated_revenue_avg) OVER w, 0) - 1 AS gr
    FROM est_clean WINDOW w AS (PARTITION BY symbol ORDER BY date)
)
SELECT symbol, date, fy1_eps, fy2_eps,
       CASE WHEN count(ge) OVER f = 5 THEN avg(ge) OVER f END AS long_term_growth,
       CASE WHEN count(gr) OVER f = 5 THEN avg(gr) OVER f END AS long_term_sales_growth
FROM g WINDOW f AS (PARTITION BY symbol ORDER BY date ROWS BETWEEN 4 PRECEDING AND CURRENT ROW)
