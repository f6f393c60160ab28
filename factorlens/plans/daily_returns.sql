-- Stock and index close per clean price row, with returns against the symbol's previous row.
WITH deliveries AS (
    SELECT symbol, retrieved_at, delivery_id FROM price_history GROUP BY ALL
), latest AS (
    SELECT symbol, arg_max(delivery_id, (retrieved_at, delivery_id)) AS delivery_id
    FROM deliveries GROUP BY symbol
), clean AS (
    SELECT DISTINCT p.symbol, p.date, p.adj_close
    FROM price_history p JOIN latest l ON p.symbol = l.symbol AND p.delivery_id = l.delivery_id
    WHERE p.date >= DATE '1900-01-01' AND isfinite(p.adj_close)
), market AS (
    SELECT DISTINCT date, CASE WHEN isfinite(adj_close) THEN adj_close END AS adj_close
    FROM index_levels WHERE collected_date = (SELECT max(collected_date) FROM index_levels)
), joined AS (
    SELECT c.symbol, c.date, c.adj_close, m.adj_close AS market_close
    FROM clean c LEFT JOIN market m ON c.date = m.date
)
SELECT symbol, date, adj_close, market_close,
       adj_close / nullif(lag(adj_close) OVER w, 0) - 1 AS ret,
       market_close / nullif(lag(market_close) OVER w, 0) - 1 AS market_ret
FROM joined WINDOW w AS (PARTITION BY symbol ORDER BY date)
