-- uses: clean_candles
WITH hours AS (
    SELECT symbol, timestamp,
           date_diff('hour', lag(timestamp) OVER (PARTITION BY symbol ORDER BY timestamp), timestamp) - 1 AS hole
    FROM clean_candles
)
SELECT symbol, min(timestamp) AS session_start, max(timestamp) AS session_end, count(*) AS covered_hours,
       coalesce(sum(hole) FILTER (hole <= 4), 0)::BIGINT AS missing_hours
FROM (SELECT *, count(*) FILTER (hole > 4) OVER (PARTITION BY symbol ORDER BY timestamp) AS session FROM hours)
GROUP BY symbol, session
