-- Distinct company and sector pairs of each symbol across the daily member versions.
SELECT DISTINCT m.symbol, m.name AS company, m.sector
FROM members m
JOIN (SELECT retrieved_sys_date, symbol, max(retrieved_date) AS retrieved_date
      FROM members GROUP BY ALL) n
  ON m.retrieved_sys_date = n.retrieved_sys_date AND m.symbol = n.symbol AND m.retrieved_date = n.retrieved_date
