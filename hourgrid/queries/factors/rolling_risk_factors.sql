-- uses: build_hourly_panel
SELECT symbol, timestamp,
       CASE WHEN count(ret_1h) OVER last_day = 24 THEN stddev_samp(ret_1h) OVER last_day END AS vol_24h,
       CASE WHEN count(ret_1h) OVER last_week = 168 THEN stddev_samp(ret_1h) OVER last_week END AS vol_168h,
       CASE WHEN count(high + low) OVER last_day = 24 AND min(low) OVER last_day > 0
            THEN max(high) OVER last_day / min(low) OVER last_day - 1 END AS range_24h,
       CASE WHEN count(dollar_volume) OVER last_day = 24 THEN sum(dollar_volume) OVER last_day END AS dollar_volume_24h,
       CASE WHEN count(ret_1h) OVER last_day = 24 AND dollar_volume_24h > 0
            THEN sum(abs(ret_1h)) OVER last_day / dollar_volume_24h END AS illiquidity_24h
FROM build_hourly_panel
WINDOW last_day AS (PARTITION BY symbol ORDER BY timestamp ROWS 23 PRECEDING),
       last_week AS (PARTITION BY symbol ORDER BY timestamp ROWS 167 PRECEDING)
QUALIFY is_active
