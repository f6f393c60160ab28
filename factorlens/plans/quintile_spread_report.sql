-- uses: complete_scores
-- Annualised quintile returns per label and the top-minus-bottom spread.
WITH q AS (
    SELECT *, CASE WHEN z_score IS NOT NULL THEN ntile(5) OVER (
        PARTITION BY date, sector, "group", factor, z_score IS NULL ORDER BY round(z_score, 9), symbol) END AS quintile
    FROM complete_scores
), r AS (
    SELECT "group", factor,
           pow(1 + avg(one_month_fwd) FILTER (WHERE quintile = 1), 12) - 1 AS q1,
           pow(1 + avg(one_month_fwd) FILTER (WHERE quintile = 2), 12) - 1 AS q2,
           pow(1 + avg(one_month_fwd) FILTER (WHERE quintile = 3), 12) - 1 AS q3,
           pow(1 + avg(one_month_fwd) FILTER (WHERE quintile = 4), 12) - 1 AS q4,
           pow(1 + avg(one_month_fwd) FILTER (WHERE quintile = 5), 12) - 1 AS q5
    FROM q GROUP BY ALL
)
SELECT *, q5 - q1 AS fn_f1 FROM r ORDER BY abs(fn_f1) DESC NULLS LAST, "group", factor
