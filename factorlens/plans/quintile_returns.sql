-- uses: complete_scores
-- Annualised mean next-month return of each quintile of each label.
WITH q AS (
    SELECT *, CASE WHEN z_score IS NOT NULL THEN ntile(5) OVER (
        PARTITION BY date, sector, "group", factor, z_score IS NULL ORDER BY round(z_score, 9), symbol) END AS quintile
    FROM complete_scores
)
SELECT "group", factor, quintile, pow(1 + avg(one_month_fwd), 12) - 1 AS annual_return
FROM q WHERE quintile IS NOT NULL GROUP BY ALL
