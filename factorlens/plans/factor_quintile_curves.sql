-- uses: complete_scores
-- Cumulative equal-weight curve of each quintile of every label since 2020-01-01.
WITH q AS (
    SELECT *, CASE WHEN z_score IS NOT NULL THEN ntile(5) OVER (
        PARTITION BY date, sector, "group", factor, z_score IS NULL ORDER BY round(z_score, 9), symbol) END AS quintile
    FROM complete_scores
), m AS (
    SELECT "group", factor, date, quintile, avg(one_month_fwd) AS one_month_fwd
    FROM q WHERE quintile IS NOT NULL GROUP BY ALL
), kept AS (
    SELECT *, count(one_month_fwd) OVER w AS n_known, count(*) OVER w AS n_all, product(1 + one_month_fwd) OVER w AS g
    FROM m WHERE date >= DATE '2020-01-01'
    WINDOW w AS (PARTITION BY "group", factor, quintile ORDER BY date ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
)
SELECT "group", factor, date, quintile, one_month_fwd, CASE WHEN n_known = n_all THEN g - 1 END AS cum_ret FROM kept
