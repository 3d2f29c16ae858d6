-- uses: build_hourly_panel
WITH closes AS (
    SELECT symbol, timestamp, close, max(close) OVER (PARTITION BY symbol ORDER BY timestamp) AS peak
    FROM build_hourly_panel
    WHERE is_active AND close > 0
), troughs AS (
    SELECT symbol, peak, 1 - close / peak AS max_drawdown, if(max_drawdown > 0, timestamp, NULL) AS trough_time
    FROM closes
    QUALIFY row_number() OVER (PARTITION BY symbol ORDER BY max_drawdown DESC, timestamp) = 1
)
SELECT symbol, max_drawdown,
       max(timestamp) FILTER (timestamp < trough_time AND close = troughs.peak) AS peak_time,
       trough_time,
       min(timestamp) FILTER (timestamp > trough_time AND close >= troughs.peak) AS recovery_time
FROM troughs JOIN closes USING (symbol)
GROUP BY symbol, max_drawdown, trough_time
