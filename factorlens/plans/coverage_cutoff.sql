-- uses: factor_long_panel
-- Scoreable symbols per date and the last date whose count did not fall.
WITH counts AS (
    SELECT date, count(DISTINCT CASE WHEN one_month_fwd IS NOT NULL THEN symbol END) AS symbols
    FROM factor_long_panel GROUP BY date
), flagged AS (
    SELECT date, symbols, coalesce(symbols >= lag(symbols) OVER (ORDER BY date), false) AS ok FROM counts
)
SELECT date, symbols, coalesce(date = (SELECT max(date) FROM flagged WHERE ok), false) AS is_cutoff
FROM flagged
