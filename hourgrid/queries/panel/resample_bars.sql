-- uses: build_hourly_panel
SELECT period, symbol, time_bucket(length, timestamp) AS bar_start,
       arg_min(open, timestamp) AS open, max(high) AS high, min(low) AS low, arg_max(close, timestamp) AS close,
       sum(volume) AS volume, sum(dollar_volume) AS dollar_volume,
       count(*) AS candle_count, count(*) FILTER (data_quality = 'ohlc_violation') AS violation_count
FROM build_hourly_panel,
     (VALUES ('4h', INTERVAL 4 HOUR), ('1d', INTERVAL 1 DAY), ('1w', INTERVAL 7 DAY)) AS periods(period, length)
WHERE is_active AND data_quality IS NOT NULL
GROUP BY ALL
