-- Daily rate of the index over the next 20 rows, compounded since 2020-01-01.
WITH idx AS (
    SELECT DISTINCT date, CASE WHEN isfinite(adj_close) THEN adj_close END AS adj_close
    FROM index_levels WHERE collected_date = (SELECT max(collected_date) FROM index_levels)
), rated AS (
    SELECT date, adj_close,
           (lead(adj_close, 20) OVER (ORDER BY date) / nullif(adj_close, 0) - 1) / 20 AS one_month_fwd
    FROM idx
), kept AS (
    SELECT *, count(one_month_fwd) OVER w AS n_known, count(*) OVER w AS n_all,
           sum(ln(1 + one_month_fwd)) OVER w AS log_growth
    FROM rated WHERE date >= DATE '2020-01-01'
    WINDOW w AS (ORDER BY date ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
)
SELECT date, adj_close, one_month_fwd,
       CASE WHEN n_known = n_all THEN exp(log_growth) - 1 END AS cum_ret
FROM kept
