-- Root of the scaled drawdown of today's price below its 300-row high.
WITH deliveries AS (
    SELECT symbol, retrieved_at, delivery_id FROM price_history GROUP BY ALL
), latest AS (
    SELECT symbol, arg_max(delivery_id, (retrieved_at, delivery_id)) AS delivery_id
    FROM deliveries GROUP BY symbol
), clean AS (
    SELECT DISTINCT p.symbol, p.date, p.adj_close
    FROM price_history p JOIN latest l ON p.symbol = l.symbol AND p.delivery_id = l.delivery_id
    WHERE p.date >= DATE '1900-01-01' AND isfinite(p.adj_close)
), framed AS (
    SELECT symbol, date, adj_close, row_number() OVER w AS rn,
           max(adj_close) OVER (w ROWS BETWEEN 299 PRECEDING AND CURRENT ROW) AS m
    FROM clean WINDOW w AS (PARTITION BY symbol ORDER BY date)
)
SELECT symbol, date,
       CASE WHEN rn >= 300 THEN sqrt(abs(100 * (adj_close - m) / nullif(m, 0) / 300)) END AS market_lt_ulcer_index
FROM framed
