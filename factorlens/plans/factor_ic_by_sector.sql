-- uses: sector_zscores
-- Correlation of z-scores with next-month returns per month, sector and factor.
WITH pairs AS (
    SELECT *, CASE WHEN z_score IS NOT NULL AND one_month_fwd IS NOT NULL THEN z_score END AS x,
              CASE WHEN z_score IS NOT NULL AND one_month_fwd IS NOT NULL THEN one_month_fwd END AS y
    FROM sector_zscores
), m AS (
    SELECT date, sector, "group", factor, count(x) AS n, covar_samp(x, y) AS c,
           stddev_samp(x) AS sx, stddev_samp(y) AS sy
    FROM pairs GROUP BY date, sector, "group", factor
)
SELECT date, sector, "group", factor,
       CASE WHEN n >= 2 AND sx >= 1e-12 AND sy >= 1e-12 THEN c / (sx * sy) END AS ic
FROM m
