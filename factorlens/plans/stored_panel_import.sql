-- Every version of the panels stored with text dates and epoch seconds, typed.
SELECT try_cast(retrieved_sys_date AS DATE) AS retrieved_sys_date,
       make_timestamptz(CAST(round(retrieved_date * 1000000) AS BIGINT)) AS retrieved_date,
       try_cast(date AS DATE) AS date, symbol,
       CASE WHEN isfinite(adj_close) THEN adj_close END AS adj_close,
       CASE WHEN isfinite(COLUMNS(* EXCLUDE (retrieved_sys_date, retrieved_date, date, symbol, adj_close)))
            THEN COLUMNS(* EXCLUDE (retrieved_sys_date, retrieved_date, date, symbol, adj_close)) END
FROM (SELECT DISTINCT * FROM stored_panels)
WHERE isfinite(retrieved_date) AND try_cast(retrieved_sys_date AS DATE) IS NOT NULL AND try_cast(date AS DATE) IS NOT NULL
  AND regexp_full_match(retrieved_sys_date, '\d{4}-\d{2}-\d{2}') AND regexp_full_match(date, '\d{4}-\d{2}-\d{2}')
