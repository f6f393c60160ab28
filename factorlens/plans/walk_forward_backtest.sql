-- uses: walk_forward_group_scores, walk_forward_group_weights
-- Monthly return of the top alpha quintile with weights known beforehand.
WITH months AS (
    SELECT date, lag(date) OVER (ORDER BY date) AS before FROM (SELECT DISTINCT date FROM walk_forward_group_scores)
), alpha AS (
    SELECT g.symbol, g.sector, g.date, any_value(g.one_month_fwd) AS one_month_fwd,
           coalesce(sum(w.weight * greatest(-3.0, least(3.0, w.lvrb * g.z_score))), 0.0) AS alpha
    FROM walk_forward_group_scores g
    JOIN months m ON m.date = g.date
    LEFT JOIN walk_forward_group_weights w
      ON w.sector IS NOT DISTINCT FROM g.sector AND w."group" = g."group" AND w.date = m.before
    WHERE EXISTS (SELECT 1 FROM walk_forward_group_weights k
                  WHERE k.sector IS NOT DISTINCT FROM g.sector AND k.date = m.before)
    GROUP BY g.symbol, g.sector, g.date
), ranked AS (
    SELECT *, ntile(5) OVER (PARTITION BY date, sector ORDER BY round(alpha, 9), symbol) AS quintile FROM alpha
), returns AS (
    SELECT date, count(*) FILTER (quintile = 5) AS held, avg(one_month_fwd) FILTER (quintile = 5) AS top_return,
           avg(one_month_fwd) AS all_return
    FROM ranked GROUP BY date HAVING count(*) FILTER (quintile = 5) > 0
)
SELECT date, held, top_return, all_return, top_return - all_return AS excess,
       product(1 + top_return) OVER (ORDER BY date) - 1 AS top_cum,
       product(1 + all_return) OVER (ORDER BY date) - 1 AS all_cum
FROM returns
