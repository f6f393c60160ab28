-- uses: complete_scores
-- Per month and label, the correlation between each symbol's score and its previous score.
WITH paired AS (
    SELECT *, lag(z_score) OVER (PARTITION BY symbol, "group", factor ORDER BY date) AS prev_z_score
    FROM complete_scores
), m AS (
    SELECT date, "group", factor,
           count(CASE WHEN z_score IS NOT NULL AND prev_z_score IS NOT NULL THEN 1 END) AS n,
           covar_samp(CASE WHEN prev_z_score IS NOT NULL THEN z_score END,
                      CASE WHEN z_score IS NOT NULL THEN prev_z_score END) AS c,
           stddev_samp(CASE WHEN prev_z_score IS NOT NULL THEN z_score END) AS sx,
           stddev_samp(CASE WHEN z_score IS NOT NULL THEN prev_z_score END) AS sy
    FROM paired GROUP BY date, "group", factor
)
SELECT date, "group", factor,
       CASE WHEN n >= 2 AND sx >= 1e-12 AND sy >= 1e-12 THEN c / (sx * sy) END AS autocorrelation, n
FROM m
