-- Name, sector and sub-sector of every symbol from its own newest snapshot.
SELECT DISTINCT m.symbol, m.name, m.sector, m.sub_sector
FROM members m
JOIN (SELECT symbol, max(retrieved_date) AS retrieved_date FROM members GROUP BY symbol) n
  ON m.symbol = n.symbol AND m.retrieved_date = n.retrieved_date
