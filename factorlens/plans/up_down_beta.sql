-- Correlation with the market on up days minus that on down days over 255 rows.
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
), returns AS (
    SELECT symbol, date, row_number() OVER w AS rn,
           adj_close / nullif(lag(adj_close) OVER w, 0) - 1 AS ret,
           market_close / nullif(lag(market_close) OVER w, 0) - 1 AS market_ret
    FROM joined WINDOW w AS (PARTITION BY symbol ORDER BY date)
), masked AS (
    SELECT *,
           CASE WHEN ret IS NOT NULL AND market_ret >= 0 THEN ret END AS ux,
           CASE WHEN ret IS NOT NULL AND market_ret >= 0 THEN market_ret END AS uy,
           CASE WHEN ret IS NOT NULL AND market_ret <= 0 THEN ret END AS dx,
           CASE WHEN ret IS NOT NULL AND market_ret <= 0 THEN market_ret END AS dy
    FROM returns
), moments AS (
    SELECT symbol, date, rn,
           covar_samp(ux, uy) OVER f AS ucov, stddev_samp(ux) OVER f AS usx, stddev_samp(uy) OVER f AS usy,
           covar_samp(dx, dy) OVER f AS dcov, stddev_samp(dx) OVER f AS dsx, stddev_samp(dy) OVER f AS dsy
    FROM masked WINDOW f AS (PARTITION BY symbol ORDER BY date ROWS BETWEEN 254 PRECEDING AND CURRENT ROW)
)
SELECT symbol, date,
       CASE WHEN rn >= 255 AND usx >= 1e-12 AND usy >= 1e-12 AND dsx >= 1e-12 AND dsy >= 1e-12
            THEN ucov / (usx * usy) - dcov / (dsx * dsy) END AS market_up_down_beta
FROM moments
