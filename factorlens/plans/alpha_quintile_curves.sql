-- uses: complete_scores
-- Cumulative equal-weight curve of each alpha quintile since 2020-01-01.
WITH a AS (
    SELECT *, ntile(5) OVER (PARTITION BY date, sector ORDER BY round(z_score, 9), symbol) AS quintile
    FROM complete_scores WHERE "group" = 'alpha' AND factor = 'alpha'
), m AS (
    SELECT date, quintile, avg(one_month_fwd) AS one_month_fwd FROM a GROUP BY ALL
), kept AS (
    SELECT *, count(one_month_fwd) OVER w AS n_known, count(*) OVER w AS n_all, product(1 + one_month_fwd) OVER w AS g
    FROM m WHERE date >= DATE '2020-01-01'
    WINDOW w AS (PARTITION BY quintile ORDER BY date ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
)
SELECT 'alpha' AS "group", 'alpha' AS factor, date, quintile, one_month_fwd,
       CASE WHEN n_known = n_all THEN g - 1 END AS cum_ret
FROM kept
