-- uses: factor_ic_by_sector
-- Weight and sign of each factor within its group from the trailing twelve-month IC.
WITH t AS (
    SELECT *, CASE WHEN count(ic) OVER w = 12 THEN avg(ic) OVER w END AS t0
    FROM factor_ic_by_sector
    WINDOW w AS (PARTITION BY sector, "group", factor ORDER BY date ROWS BETWEEN 11 PRECEDING AND CURRENT ROW)
), t2 AS (
    SELECT *, CASE WHEN abs(t0) < 1e-12 THEN 0.0 ELSE t0 END AS trailing_ic FROM t
), w AS (
    SELECT sector, "group", factor, date,
           abs(trailing_ic) / nullif(sum(abs(trailing_ic)) OVER (PARTITION BY sector, "group", date), 0) AS weight,
           CASE WHEN trailing_ic > 0 THEN 1.0 WHEN trailing_ic < 0 THEN -1.0 END AS lvrb
    FROM t2
)
SELECT * FROM w WHERE weight IS NOT NULL AND lvrb IS NOT NULL
