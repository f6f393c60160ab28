-- uses: monthly_factor_panel
-- Share of symbols with a value for each factor in each panel month.
WITH counts AS (
    SELECT date, count(DISTINCT symbol) AS symbols,
           count(DISTINCT CASE WHEN COLUMNS(* EXCLUDE (retrieved_sys_date, retrieved_date, adj_close, date, symbol))
                 IS NOT NULL THEN symbol END)
    FROM monthly_factor_panel GROUP BY date
), long AS (
    UNPIVOT counts ON COLUMNS(* EXCLUDE (date, symbols)) INTO NAME key VALUE filled
)
SELECT date, key, symbols, filled, filled / symbols AS share FROM long
