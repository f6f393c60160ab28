-- uses: sector_zscores
-- Pooled correlation between the z-scores of every pair of factor labels.
WITH labels AS (
    SELECT DISTINCT "group", factor FROM sector_zscores
), pairs AS (
    SELECT a."group" AS group_a, a.factor AS factor_a, b."group" AS group_b, b.factor AS factor_b
    FROM labels a JOIN labels b ON (a."group", a.factor) < (b."group", b.factor)
), z AS (
    SELECT symbol, date, "group", factor, z_score FROM sector_zscores WHERE z_score IS NOT NULL
), joined AS (
    SELECT p.*, x.z_score AS za, y.z_score AS zb
    FROM pairs p
    LEFT JOIN z x ON x."group" = p.group_a AND x.factor = p.factor_a
    LEFT JOIN z y ON y."group" = p.group_b AND y.factor = p.factor_b AND y.symbol = x.symbol AND y.date = x.date
), m AS (
    SELECT group_a, factor_a, group_b, factor_b, count(zb) AS n,
           covar_samp(CASE WHEN zb IS NOT NULL THEN za END, zb) AS c,
           stddev_samp(CASE WHEN zb IS NOT NULL THEN za END) AS sx, stddev_samp(zb) AS sy
    FROM joined GROUP BY ALL
)
SELECT group_a, factor_a, group_b, factor_b,
       CASE WHEN n >= 2 AND sx >= 1e-12 AND sy >= 1e-12 THEN c / (sx * sy) END AS cor, n
FROM m
