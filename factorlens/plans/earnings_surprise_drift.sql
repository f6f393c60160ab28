-- uses: daily_returns
-- Returns against the index after earnings surprises, by quintile of surprise.
WITH numbered AS (
    SELECT *, row_number() OVER (PARTITION BY symbol ORDER BY date) AS rn FROM daily_returns
), newest AS (
    SELECT symbol, date, eps, eps_estimated, "time",
           row_number() OVER (PARTITION BY symbol, date ORDER BY updated_from_date DESC NULLS LAST) AS place
    FROM earnings_reports
), bases AS (
    SELECT e.symbol, e.date, e.eps - e.eps_estimated AS difference, max(n.rn) AS base
    FROM newest e JOIN numbered n ON n.symbol = e.symbol AND (n.date < e.date OR (n.date = e.date AND e."time" = 'amc'))
    WHERE place = 1 AND isfinite(eps) AND isfinite(eps_estimated)
    GROUP BY ALL
), events AS (
    SELECT b.symbol, b.date, b.base, difference / n.adj_close AS surprise, n.adj_close, n.market_close
    FROM bases b JOIN numbered n ON n.symbol = b.symbol AND n.rn = b.base WHERE n.adj_close > 0
), ranked AS (
    SELECT *, ntile(5) OVER (PARTITION BY date_trunc('quarter', date) ORDER BY round(surprise, 9), symbol, date) AS quintile
    FROM events
), moves AS (
    SELECT r.quintile, h.horizon,
           n.adj_close / r.adj_close - n.market_close / nullif(r.market_close, 0) AS abnormal
    FROM ranked r CROSS JOIN (SELECT unnest([1, 5, 20, 60]) AS horizon) h
    LEFT JOIN numbered n ON n.symbol = r.symbol AND n.rn = r.base + h.horizon
)
SELECT quintile, CAST(horizon AS BIGINT) AS horizon, count(abnormal) AS events, avg(abnormal) AS mean_abnormal,
       CASE WHEN stddev_samp(abnormal) > 0 THEN avg(abnormal) / (stddev_samp(abnormal) / sqrt(count(abnormal))) END AS t_stat
FROM moves GROUP BY quintile, horizon
