-- The newest index collection, one row per date, without collected_date.
SELECT DISTINCT date,
       CASE WHEN isfinite(open) THEN open END AS open,
       CASE WHEN isfinite(high) THEN high END AS high,
       CASE WHEN isfinite(low) THEN low END AS low,
       CASE WHEN isfinite(close) THEN close END AS close,
       CASE WHEN isfinite(adj_close) THEN adj_close END AS adj_close,
       volume
FROM index_levels WHERE collected_date = (SELECT max(collected_date) FROM index_levels)
