-- uses: build_hourly_panel
SELECT symbol, timestamp, ret_1h,
       CASE WHEN close > 0 AND lag(close) OVER history > 0 THEN ln(close / lag(close) OVER history) END AS log_ret_1h,
       known / nullif(lag(known) OVER history, 0) - 1 AS bridged_ret_1h
FROM (
    SELECT *, last_value(close IGNORE NULLS) OVER (PARTITION BY symbol ORDER BY timestamp) AS known
    FROM build_hourly_panel
)
WINDOW history AS (PARTITION BY symbol ORDER BY timestamp)
