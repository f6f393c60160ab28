-- uses: group_scores, group_weights
-- One alpha score per symbol and month from its group scores.
SELECT g.symbol, any_value(g.name) AS name, any_value(g.sector) AS sector, any_value(g.sub_sector) AS sub_sector,
       g.date, 'alpha' AS "group", 'alpha' AS factor,
       coalesce(sum(w.weight * greatest(-3.0, least(3.0, w.lvrb * g.z_score))), 0.0) AS z_score
FROM group_scores g
LEFT JOIN group_weights w ON g.sector IS NOT DISTINCT FROM w.sector AND g."group" = w."group" AND g.date = w.date
GROUP BY g.symbol, g.date
