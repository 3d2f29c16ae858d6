-- Trend following under every pair of lengths, on the rows that have a slow average.
-- uses: build_hourly_panel
WITH averages AS (
    SELECT fast_hours, slow_hours, symbol, timestamp, close, fwd_ret_1h,
           avg(close) OVER (history ROWS fast_hours - 1 PRECEDING) AS sma_fast,
           avg(close) OVER (history ROWS slow_hours - 1 PRECEDING) AS sma_slow
    FROM build_hourly_panel,
         (VALUES (6), (12), (24)) AS fast(fast_hours),
         (VALUES (48), (96), (168)) AS slow(slow_hours)
    WINDOW history AS (PARTITION BY fast_hours, slow_hours, symbol ORDER BY timestamp)
    QUALIFY count(close) OVER (history ROWS slow_hours - 1 PRECEDING) = slow_hours
)
SELECT * EXCLUDE (fwd_ret_1h),
       CASE WHEN abs(sma_fast - sma_slow) <= 1e-9 * abs(sma_slow) THEN 0
            WHEN sma_fast > sma_slow THEN 1 ELSE -1 END::DOUBLE AS target_position,
       fwd_ret_1h, target_position * fwd_ret_1h AS strat_return
FROM averages
