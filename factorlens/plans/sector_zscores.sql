-- uses: factor_long_panel, coverage_cutoff
-- Sector z-scores of every factor value, kept with a known return up to the cutoff.
WITH universe AS (
    SELECT DISTINCT m.symbol, m.name, m.sector, m.sub_sector FROM members m
    JOIN (SELECT symbol, max(retrieved_date) AS retrieved_date FROM members GROUP BY symbol) n
      ON m.symbol = n.symbol AND m.retrieved_date = n.retrieved_date
), labelled AS (
    SELECT l.*, u.name, u.sector, u.sub_sector,
           array_to_string(list_transform(string_split(split_part(key, '_', 1), ' '),
               lambda w: upper(w[1]) || lower(w[2:])), ' ') AS "group",
           array_to_string(list_transform(string_split(replace(key[strpos(key, '_') + 1:], '_', ' '), ' '),
               lambda w: upper(w[1]) || lower(w[2:])), ' ') AS factor
    FROM factor_long_panel l LEFT JOIN universe u ON l.symbol = u.symbol
), z AS (
    SELECT *,
           CASE WHEN stddev_samp(value) OVER x >= 1e-12
                THEN (value - avg(value) OVER x) / stddev_samp(value) OVER x END AS z_score
    FROM labelled WINDOW x AS (PARTITION BY date, sector, "group", factor)
)
SELECT symbol, date, name, sector, sub_sector, "group", factor, value, z_score, one_month_fwd
FROM z
WHERE one_month_fwd IS NOT NULL
  AND ((SELECT max(date) FROM coverage_cutoff WHERE is_cutoff) IS NULL
       OR date <= (SELECT max(date) FROM coverage_cutoff WHERE is_cutoff))
