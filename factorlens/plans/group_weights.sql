-- uses: sector_zscores, group_scores
-- Weight and sign of each group within its sector from the trailing IC of group scores.
WITH fwd AS (
    SELECT DISTINCT symbol, date, one_month_fwd FROM sector_zscores
), g AS (
    SELECT s.*, f.one_month_fwd FROM group_scores s JOIN fwd f ON s.symbol = f.symbol AND s.date = f.date
), m AS (
    SELECT date, sector, "group",
           count(CASE WHEN z_score IS NOT NULL AND one_month_fwd IS NOT NULL THEN 1 END) AS n,
           covar_samp(CASE WHEN one_month_fwd IS NOT NULL THEN z_score END,
                      CASE WHEN z_score IS NOT NULL THEN one_month_fwd END) AS c,
           stddev_samp(CASE WHEN one_month_fwd IS NOT NULL THEN z_score END) AS sx,
           stddev_samp(CASE WHEN z_score IS NOT NULL THEN one_month_fwd END) AS sy
    FROM g GROUP BY date, sector, "group"
), ic AS (
    SELECT date, sector, "group", CASE WHEN n >= 2 AND sx >= 1e-12 AND sy >= 1e-12 THEN c / (sx * sy) END AS ic FROM m
), t AS (
    SELECT *, CASE WHEN count(ic) OVER w = 12 THEN avg(ic) OVER w END AS t0
    FROM ic WINDOW w AS (PARTITION BY sector, "group" ORDER BY date ROWS BETWEEN 11 PRECEDING AND CURRENT ROW)
), t2 AS (
    SELECT *, CASE WHEN abs(t0) < 1e-12 THEN 0.0 ELSE t0 END AS trailing_ic FROM t
), w AS (
    SELECT sector, "group", "group" AS factor, date,
           abs(trailing_ic) / nullif(sum(abs(trailing_ic)) OVER (PARTITION BY sector, date), 0) AS weight,
           CASE WHEN trailing_ic > 0 THEN 1.0 WHEN trailing_ic < 0 THEN -1.0 END AS lvrb
    FROM t2
)
SELECT * FROM w WHERE weight IS NOT NULL AND lvrb IS NOT NULL
