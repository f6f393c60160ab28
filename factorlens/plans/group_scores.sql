-- uses: sector_zscores, factor_weights
-- Seven weighted group scores per symbol and month, clipped at three, 0 without weights.
SELECT z.symbol, any_value(z.name) AS name, any_value(z.sector) AS sector, any_value(z.sub_sector) AS sub_sector,
       z.date, z."group", z."group" AS factor,
       coalesce(sum(w.weight * greatest(-3.0, least(3.0, w.lvrb * z.z_score))), 0.0) AS z_score
FROM sector_zscores z
LEFT JOIN factor_weights w
  ON z.sector IS NOT DISTINCT FROM w.sector AND z."group" = w."group" AND z.factor = w.factor AND z.date = w.date
GROUP BY z.symbol, z.date, z."group"
