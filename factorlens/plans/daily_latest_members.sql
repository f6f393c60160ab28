-- One member row per retrieval day and symbol, from that day's last run listing it.
SELECT DISTINCT m.*
FROM members m
JOIN (SELECT retrieved_sys_date, symbol, max(retrieved_date) AS retrieved_date
      FROM members GROUP BY ALL) n
  ON m.retrieved_sys_date = n.retrieved_sys_date AND m.symbol = n.symbol AND m.retrieved_date = n.retrieved_date
