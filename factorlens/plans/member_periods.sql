-- Longest stretches of consecutive runs that list a symbol with the same company fields.
WITH runs AS (
    SELECT retrieved_date, row_number() OVER (ORDER BY retrieved_date) AS run
    FROM (SELECT DISTINCT retrieved_date FROM members)
), listed AS (
    SELECT DISTINCT symbol, name, cik, sector, sub_sector, run FROM members JOIN runs USING (retrieved_date)
), islands AS (
    SELECT *, run - row_number() OVER (PARTITION BY symbol, name, cik, sector, sub_sector ORDER BY run) AS island
    FROM listed
), periods AS (
    SELECT symbol, name, cik, sector, sub_sector, min(run) AS first, max(run) AS last, count(*) AS runs
    FROM islands GROUP BY symbol, name, cik, sector, sub_sector, island
)
SELECT symbol, name, cik, sector, sub_sector, f.retrieved_date AS valid_from, t.retrieved_date AS valid_to, runs,
       CASE WHEN first = 1 THEN 'start'
            WHEN EXISTS (FROM listed l WHERE l.symbol = p.symbol AND l.run = p.first - 1) THEN 'changed'
            ELSE 'joined' END AS reason
FROM periods p JOIN runs f ON f.run = p.first LEFT JOIN runs t ON t.run = p.last + 1
