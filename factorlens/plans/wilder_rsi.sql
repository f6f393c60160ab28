-- Wilder RSI over 84 and 336 rows by its recursion: seeded with the mean gain and loss of
-- the first n changes, then U = U + (gain - U) / n and likewise for losses.
WITH RECURSIVE deliveries AS (
    SELECT symbol, retrieved_at, delivery_id FROM price_history GROUP BY ALL
), latest AS (
    SELECT symbol, arg_max(delivery_id, (retrieved_at, delivery_id)) AS delivery_id
    FROM deliveries GROUP BY symbol
), clean AS (
    SELECT DISTINCT p.symbol, p.date, p.adj_close
    FROM price_history p JOIN latest l ON p.symbol = l.symbol AND p.delivery_id = l.delivery_id
    WHERE p.date >= DATE '1900-01-01' AND isfinite(p.adj_close)
), numbered AS (
    SELECT symbol, date, row_number() OVER w AS rn,
           greatest(adj_close - lag(adj_close) OVER w, 0) AS gain,
           greatest(lag(adj_close) OVER w - adj_close, 0) AS loss
    FROM clean WINDOW w AS (PARTITION BY symbol ORDER BY date)
), seeds AS (
    SELECT symbol, n, n + 1 AS rn,
           avg(gain) FILTER (WHERE rn BETWEEN 2 AND n + 1) AS u,
           avg(loss) FILTER (WHERE rn BETWEEN 2 AND n + 1) AS d,
           max(rn) AS last_rn
    FROM numbered, (VALUES (84), (336)) AS lengths(n)
    GROUP BY symbol, n HAVING max(rn) >= n + 1
), smoothed(symbol, n, rn, u, d, last_rn) AS (
    SELECT symbol, n, rn, u, d, last_rn FROM seeds
    UNION ALL
    SELECT s.symbol, s.n, s.rn + 1, s.u + (x.gain - s.u) / s.n, s.d + (x.loss - s.d) / s.n, s.last_rn
    FROM smoothed s JOIN numbered x ON x.symbol = s.symbol AND x.rn = s.rn + 1
    WHERE s.rn < s.last_rn
), rsi AS (
    SELECT symbol, rn,
           max(CASE WHEN n = 84 AND u + d > 0 THEN 100 * u / (u + d) END) AS rsi_84,
           max(CASE WHEN n = 336 AND u + d > 0 THEN 100 * u / (u + d) END) AS rsi_336
    FROM smoothed GROUP BY symbol, rn
)
SELECT x.symbol, x.date, r.rsi_84, r.rsi_336, r.rsi_84 - r.rsi_336 AS market_lt_st_rsi
FROM numbered x LEFT JOIN rsi r ON x.symbol = r.symbol AND x.rn = r.rn
