-- The five market factors on every clean price row: price volatility over 336 rows,
-- 336-row minus 28-row momentum, RSI(84) - RSI(336), the 300-row ulcer index and the
-- 255-row up-minus-down correlation with the index.
WITH RECURSIVE deliveries AS (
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
), numbered AS (
    SELECT c.symbol, c.date, c.adj_close, m.adj_close AS market_close,
           row_number() OVER w AS rn,
           greatest(c.adj_close - lag(c.adj_close) OVER w, 0) AS gain,
           greatest(lag(c.adj_close) OVER w - c.adj_close, 0) AS loss,
           c.adj_close / nullif(lag(c.adj_close) OVER w, 0) - 1 AS ret,
           m.adj_close / nullif(lag(m.adj_close) OVER w, 0) - 1 AS market_ret,
           lag(c.adj_close, 28) OVER w AS p28,
           lag(c.adj_close, 336) OVER w AS p336
    FROM clean c LEFT JOIN market m ON c.date = m.date
    WINDOW w AS (PARTITION BY c.symbol ORDER BY c.date)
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
           max(CASE WHEN n = 84 AND u + d > 0 THEN 100 * u / (u + d) END)
         - max(CASE WHEN n = 336 AND u + d > 0 THEN 100 * u / (u + d) END) AS market_lt_st_rsi
    FROM smoothed GROUP BY symbol, rn
), masked AS (
    SELECT *,
           CASE WHEN ret IS NOT NULL AND market_ret >= 0 THEN ret END AS ux,
           CASE WHEN ret IS NOT NULL AND market_ret >= 0 THEN market_ret END AS uy,
           CASE WHEN ret IS NOT NULL AND market_ret <= 0 THEN ret END AS dx,
           CASE WHEN ret IS NOT NULL AND market_ret <= 0 THEN market_ret END AS dy
    FROM numbered
), framed AS (
    SELECT symbol, date, adj_close, rn, p28, p336,
           stddev_samp(adj_close) OVER (w ROWS BETWEEN 335 PRECEDING AND CURRENT ROW) AS sd336,
           max(adj_close) OVER (w ROWS BETWEEN 299 PRECEDING AND CURRENT ROW) AS high300,
           covar_samp(ux, uy) OVER b AS ucov, stddev_samp(ux) OVER b AS usx, stddev_samp(uy) OVER b AS usy,
           covar_samp(dx, dy) OVER b AS dcov, stddev_samp(dx) OVER b AS dsx, stddev_samp(dy) OVER b AS dsy
    FROM masked
    WINDOW w AS (PARTITION BY symbol ORDER BY date),
           b AS (PARTITION BY symbol ORDER BY date ROWS BETWEEN 254 PRECEDING AND CURRENT ROW)
)
SELECT f.symbol, f.date, f.adj_close,
       CASE WHEN f.rn >= 336 THEN f.sd336 END AS market_1_y_volatility,
       (f.adj_close / nullif(f.p336, 0) - 1) - (f.adj_close / nullif(f.p28, 0) - 1) AS market_lt_st_momentum,
       r.market_lt_st_rsi,
       CASE WHEN f.rn >= 300 THEN sqrt(abs(100 * (f.adj_close - f.high300) / nullif(f.high300, 0) / 300)) END
           AS market_lt_ulcer_index,
       CASE WHEN f.rn >= 255 AND usx >= 1e-12 AND usy >= 1e-12 AND dsx >= 1e-12 AND dsy >= 1e-12
            THEN ucov / (usx * usy) - dcov / (dsx * dsy) END AS market_up_down_beta
FROM framed f LEFT JOIN rsi r ON f.symbol = r.symbol AND f.rn = r.rn
