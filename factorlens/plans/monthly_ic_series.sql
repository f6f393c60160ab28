-- uses: complete_scores
-- Monthly IC of every label, sectors pooled, with its twelve-month trailing mean.
WITH m AS (
    SELECT date, "group", factor,
           count(CASE WHEN z_score IS NOT NULL AND one_month_fwd IS NOT NULL THEN 1 END) AS n,
           covar_samp(CASE WHEN one_month_fwd IS NOT NULL THEN z_score END,
                      CASE WHEN z_score IS NOT NULL THEN one_month_fwd END) AS c,
           stddev_samp(CASE WHEN one_month_fwd IS NOT NULL THEN z_score END) AS sx,
           stddev_samp(CASE WHEN z_score IS NOT NULL THEN one_month_fwd END) AS sy
    FROM complete_scores GROUP BY date, "group", factor
), ic AS (
    SELECT date, "group", factor, CASE WHEN n >= 2 AND sx >= 1e-12 AND sy >= 1e-12 THEN c / (sx * sy) END AS ic, n
    FROM m
)
SELECT date, "group", factor, ic, n,
       CASE WHEN count(ic) OVER w = 12 THEN avg(ic) OVER w END AS mean_ic_12
FROM ic WINDOW w AS (PARTITION BY "group", factor ORDER BY date ROWS BETWEEN 11 PRECEDING AND CURRENT ROW)
