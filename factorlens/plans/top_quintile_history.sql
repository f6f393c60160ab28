-- uses: complete_scores
-- Alpha quintile 5 of every sector on every scored month.
WITH a AS (
    SELECT *, ntile(5) OVER (PARTITION BY date, sector ORDER BY round(z_score, 9), symbol) AS quintile
    FROM complete_scores WHERE "group" = 'alpha' AND factor = 'alpha'
)
SELECT symbol, date, sector, z_score, one_month_fwd FROM a WHERE quintile = 5
