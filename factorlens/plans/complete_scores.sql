-- uses: sector_zscores, group_scores, alpha_scores
-- Factor, group and alpha rows with company fields and the next month's return.
WITH fwd AS (
    SELECT DISTINCT symbol, date, one_month_fwd FROM sector_zscores
)
SELECT symbol, date, factor, "group", z_score, name, sector, sub_sector, one_month_fwd FROM sector_zscores
UNION ALL
SELECT s.symbol, s.date, s.factor, s."group", s.z_score, s.name, s.sector, s.sub_sector, f.one_month_fwd
FROM (SELECT * FROM group_scores UNION ALL BY NAME SELECT * FROM alpha_scores) s
JOIN fwd f ON s.symbol = f.symbol AND s.date = f.date
