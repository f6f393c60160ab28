-- Age of each symbol's last price retrieval at 2027-01-08 12:00 UTC.
WITH last AS (SELECT symbol, max(retrieved_at) AS last_retrieved FROM price_history GROUP BY symbol),
aged AS (
    SELECT symbol, last_retrieved,
           CAST(floor((epoch_us(TIMESTAMPTZ '2027-01-08 12:00:00+00') - epoch_us(last_retrieved)) / 1e6) AS BIGINT)
               AS age_seconds
    FROM last
)
SELECT symbol, last_retrieved, age_seconds,
       format('{} Hours {} Minutes {} Seconds', age_seconds // 3600, (age_seconds % 3600) // 60, age_seconds % 60)
           AS age_text
FROM aged
