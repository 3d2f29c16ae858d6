-- uses: hourly_feed_values
WITH payments AS (
    SELECT symbol, timestamp,
           date_diff('hour', lag(timestamp) OVER (PARTITION BY symbol ORDER BY timestamp), timestamp) AS interval_hours
    FROM hourly_feed_values
    WHERE feed = 'fundingRate'
)
SELECT symbol, min(timestamp) AS run_start, max(timestamp) AS run_end, interval_hours, count(*) AS payments,
       interval_hours IN (1, 4, 8) AS is_regular
FROM (
    SELECT *, row_number() OVER (PARTITION BY symbol ORDER BY timestamp)
              - row_number() OVER (PARTITION BY symbol, interval_hours ORDER BY timestamp) AS run
    FROM payments
    WHERE interval_hours IS NOT NULL
)
GROUP BY symbol, interval_hours, run
