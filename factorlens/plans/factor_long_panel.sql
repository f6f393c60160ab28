-- uses: monthly_factor_panel
-- The newest panel version of each symbol in long form, with the next month's return.
WITH newest AS (
    SELECT p.* FROM monthly_factor_panel p
    JOIN (SELECT symbol, max(retrieved_date) AS retrieved_date FROM monthly_factor_panel GROUP BY symbol) n
      ON p.symbol = n.symbol AND p.retrieved_date = n.retrieved_date
), wide AS (
    SELECT *, lead(adj_close) OVER (PARTITION BY symbol ORDER BY date) / nullif(adj_close, 0) - 1 AS one_month_fwd
    FROM newest
), long AS (
    UNPIVOT (SELECT * EXCLUDE (retrieved_sys_date, retrieved_date) FROM wide)
    ON COLUMNS(* EXCLUDE (date, symbol, adj_close, one_month_fwd)) INTO NAME key VALUE value
)
SELECT date, symbol, adj_close, one_month_fwd, key, value FROM long WHERE value IS NOT NULL
