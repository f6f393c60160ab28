-- 336-row return minus 28-row return.
WITH deliveries AS (
    SELECT symbol, retrieved_at, delivery_id FROM price_history GROUP BY ALL
), latest AS (
    SELECT symbol, arg_max(delivery_id, (retrieved_at, delivery_id)) AS delivery_id
    FROM deliveries GROUP BY symbol
), clean AS (
    SELECT DISTINCT p.symbol, p.date, p.adj_close
    FROM price_history p JOIN latest l ON p.symbol = l.symbol AND p.delivery_id = l.delivery_id
    WHERE p.date >= DATE '1900-01-01' AND isfinite(p.adj_close)
)
SELECT symbol, date,
       (adj_close / nullif(lag(adj_close, 336) OVER w, 0) - 1)
     - (adj_close / nullif(lag(adj_close, 28) OVER w, 0) - 1) AS market_lt_st_momentum
FROM clean WINDOW w AS (PARTITION BY symbol ORDER BY date)
