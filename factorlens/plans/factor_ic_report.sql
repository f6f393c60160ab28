-- uses: complete_scores
-- Pooled correlation of each label's score with the next month's return.
WITH m AS (
    SELECT "group", factor,
           count(CASE WHEN z_score IS NOT NULL AND one_month_fwd IS NOT NULL THEN 1 END) AS n,
           covar_samp(CASE WHEN one_month_fwd IS NOT NULL THEN z_score END,
                      CASE WHEN z_score IS NOT NULL THEN one_month_fwd END) AS c,
           stddev_samp(CASE WHEN one_month_fwd IS NOT NULL THEN z_score END) AS sx,
           stddev_samp(CASE WHEN z_score IS NOT NULL THEN one_month_fwd END) AS sy
    FROM complete_scores GROUP BY "group", factor
)
SELECT "group", factor, CASE WHEN n >= 2 AND sx >= 1e-12 AND sy >= 1e-12 THEN c / (sx * sy) END AS cor
FROM m ORDER BY abs(cor) DESC NULLS LAST, "group", factor
