-- uses: complete_scores
-- Quintile of every score within its month, sector and label.
SELECT symbol, date, sector, "group", factor, z_score,
       CASE WHEN z_score IS NOT NULL THEN ntile(5) OVER (
           PARTITION BY date, sector, "group", factor, z_score IS NULL ORDER BY round(z_score, 9), symbol) END
           AS quintile
FROM complete_scores
