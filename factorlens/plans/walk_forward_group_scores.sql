-- uses: sector_zscores, factor_weights
-- Group scores with the factor weights of the scored month before.
WITH months AS (
    SELECT date, lag(date) OVER (ORDER BY date) AS before FROM (SELECT DISTINCT date FROM sector_zscores)
)
SELECT z.symbol, any_value(z.sector) AS sector, z.date, z."group",
       coalesce(sum(w.weight * greatest(-3.0, least(3.0, w.lvrb * z.z_score))), 0.0) AS z_score,
       any_value(z.one_month_fwd) AS one_month_fwd
FROM sector_zscores z
JOIN months m ON m.date = z.date
LEFT JOIN factor_weights w
  ON z.sector IS NOT DISTINCT FROM w.sector AND z."group" = w."group" AND z.factor = w.factor AND w.date = m.before AND z.z_score IS NOT NULL
GROUP BY z.symbol, z.date, z."group"
