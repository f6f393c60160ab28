-- uses: complete_scores
-- Month-to-month turnover of the top alpha quintile.
WITH a AS (
    SELECT *, ntile(5) OVER (PARTITION BY date, sector ORDER BY round(z_score, 9), symbol) AS quintile
    FROM complete_scores WHERE "group" = 'alpha' AND factor = 'alpha'
), dates AS (
    SELECT date, lag(date) OVER (ORDER BY date) AS prev_date FROM (SELECT DISTINCT date FROM a)
), top AS (
    SELECT symbol, date FROM a WHERE quintile = 5
), counts AS (
    SELECT d.date, count(t.symbol) AS held,
           count(t.symbol) FILTER (WHERE NOT EXISTS (
               SELECT 1 FROM top p WHERE p.symbol = t.symbol AND p.date = d.prev_date)) AS entered
    FROM dates d LEFT JOIN top t ON t.date = d.date
    WHERE d.prev_date IS NOT NULL GROUP BY d.date
)
SELECT date, held, entered, CASE WHEN held > 0 THEN entered / held END AS turnover FROM counts
