-- uses: factor_long_panel, sector_zscores, factor_weights, walk_forward_group_weights, latest_universe
-- Every stock scored for the latest month with the weights of the last month with known returns.
WITH z AS (
    SELECT l.symbol, l.date, u.name, u.sector, u.sub_sector, n."group", n.factor,
           CASE WHEN stddev_samp(l.value) OVER x >= 1e-12
                THEN (l.value - avg(l.value) OVER x) / stddev_samp(l.value) OVER x END AS z_score
    FROM factor_long_panel l
    LEFT JOIN latest_universe u ON u.symbol = l.symbol
    JOIN (SELECT DISTINCT "group", factor, lower("group" || '_' || replace(factor, ' ', '_')) AS key FROM sector_zscores) n
      ON n.key = l.key
    WHERE l.date = (SELECT max(date) FROM factor_long_panel)
    WINDOW x AS (PARTITION BY u.sector, l.key)
), g AS (
    SELECT z.symbol, z.date, z.name, z.sector, z.sub_sector, z."group",
           coalesce(sum(w.weight * greatest(-3.0, least(3.0, w.lvrb * z.z_score))), 0.0) AS z_score
    FROM z
    LEFT JOIN factor_weights w
      ON w.sector IS NOT DISTINCT FROM z.sector AND w.factor = z.factor AND w."group" = z."group"
     AND w.date = (SELECT max(date) FROM sector_zscores) AND z.z_score IS NOT NULL
    GROUP BY ALL
), a AS (
    SELECT g.symbol, g.date, g.name, g.sector, g.sub_sector,
           max(g.z_score) FILTER (g."group" = 'Market') AS market, max(g.z_score) FILTER (g."group" = 'Value') AS value,
           max(g.z_score) FILTER (g."group" = 'Profitability') AS profitability,
           max(g.z_score) FILTER (g."group" = 'Solvency') AS solvency,
           max(g.z_score) FILTER (g."group" = 'Growth') AS growth,
           max(g.z_score) FILTER (g."group" = 'Quality') AS quality,
           max(g.z_score) FILTER (g."group" = 'Efficiency') AS efficiency,
           CASE WHEN EXISTS (SELECT 1 FROM walk_forward_group_weights k
                             WHERE k.sector IS NOT DISTINCT FROM g.sector AND k.date = (SELECT max(date) FROM sector_zscores))
                THEN coalesce(sum(w.weight * greatest(-3.0, least(3.0, w.lvrb * g.z_score))), 0.0) END AS alpha
    FROM g
    LEFT JOIN walk_forward_group_weights w
      ON w.sector IS NOT DISTINCT FROM g.sector AND w."group" = g."group" AND w.date = (SELECT max(date) FROM sector_zscores)
    GROUP BY g.symbol, g.date, g.name, g.sector, g.sub_sector
)
SELECT *, CASE WHEN alpha IS NOT NULL
               THEN ntile(5) OVER (PARTITION BY sector, alpha IS NULL ORDER BY round(alpha, 9), symbol) END AS quintile
FROM a
