-- Sum of the last four reported EPS values at each announcement.
WITH er AS (
    SELECT DISTINCT symbol, date AS date, CASE WHEN isfinite(eps) THEN eps END AS eps, CASE WHEN isfinite(eps_estimated) THEN eps_estimated END AS eps_estimated, CASE WHEN isfinite(revenue) THEN revenue END AS revenue, CASE WHEN isfinite(revenue_estimated) THEN revenue_estimated END AS revenue_estimated, NULL AS _pad FROM earnings_reports
), er_bad AS (
    SELECT symbol FROM er GROUP BY symbol, date HAVING count(*) > 1
), er_clean AS (
    SELECT * FROM er WHERE symbol NOT IN (SELECT symbol FROM er_bad)
)
SELECT symbol, date,
       CASE WHEN count(eps) OVER f = 4 THEN sum(eps) OVER f END AS ttm_eps
FROM er_clean WINDOW f AS (PARTITION BY symbol ORDER BY date ROWS BETWEEN 3 PRECEDING AND CURRENT ROW)
