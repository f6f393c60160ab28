-- Current members with no price retrieval from 2027-01-03 to 2027-01-08 (UTC dates).
SELECT DISTINCT symbol FROM members
WHERE retrieved_date = (SELECT max(retrieved_date) FROM members)
  AND symbol NOT IN (
      SELECT symbol FROM price_history
      WHERE CAST(timezone('UTC', retrieved_at) AS DATE) BETWEEN DATE '2027-01-03' AND DATE '2027-01-08')
