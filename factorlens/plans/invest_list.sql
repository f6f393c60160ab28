-- uses: complete_scores
-- Alpha quintile 5 of each sector on the latest scored month, return as percent text.
WITH a AS (
    SELECT *, ntile(5) OVER (PARTITION BY date, sector ORDER BY round(z_score, 9), symbol) AS quintile
    FROM complete_scores WHERE "group" = 'alpha' AND factor = 'alpha'
)
SELECT symbol, name, sector, sub_sector, z_score,
       CASE WHEN one_month_fwd IS NOT NULL THEN printf('%.2f%%', round(100 * one_month_fwd, 2)) END AS one_month_fwd
FROM a WHERE quintile = 5 AND date = (SELECT max(date) FROM a)
