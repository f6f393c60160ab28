-- Each symbol's latest delivery (greatest retrieved_at, then delivery_id), one row per
-- (symbol, date), non-finite doubles as null, dates before 1900-01-01 dropped.
WITH deliveries AS (
    SELECT symbol, retrieved_at, delivery_id FROM price_history GROUP BY ALL
), latest AS (
    SELECT symbol, arg_max(delivery_id, (retrieved_at, delivery_id)) AS delivery_id
    FROM deliveries GROUP BY symbol
)
SELECT DISTINCT
    p.symbol, p.date,
    CASE WHEN isfinite(p.open) THEN p.open END AS open,
    CASE WHEN isfinite(p.high) THEN p.high END AS high,
    CASE WHEN isfinite(p.low) THEN p.low END AS low,
    CASE WHEN isfinite(p.close) THEN p.close END AS close,
    CASE WHEN isfinite(p.adj_close) THEN p.adj_close END AS adj_close,
    p.volume, p.delivery_id, p.retrieved_at
FROM price_history p JOIN latest l ON p.symbol = l.symbol AND p.delivery_id = l.delivery_id
WHERE p.date >= DATE '1900-01-01'
