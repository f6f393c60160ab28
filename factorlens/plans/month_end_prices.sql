-- Last clean price of each symbol and calendar month, dated the first of the next month.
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
SELECT symbol, CAST(date_trunc('month', date) + INTERVAL 1 MONTH AS DATE) AS date,
       arg_max(adj_close, date) AS adj_close
FROM clean GROUP BY symbol, date_trunc('month', date)
