-- uses: build_hourly_panel
SELECT symbol,
       min(timestamp) FILTER (is_active) AS first_trade_time,
       max(timestamp) FILTER (is_active) AS last_trade_time,
       min(timestamp) FILTER (funding_rate IS NOT NULL) AS first_funding_time
FROM build_hourly_panel
GROUP BY symbol
