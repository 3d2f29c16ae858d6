-- The panel with the further columns that several studies need.
-- uses: build_hourly_panel, clean_candles, hourly_feed_values
SELECT panel.*, quote_volume, paid,
       close / nullif(lag(close, 24) OVER (PARTITION BY symbol ORDER BY timestamp), 0) - 1 AS momentum
FROM build_hourly_panel AS panel
LEFT JOIN (SELECT symbol, timestamp, quote_volume FROM clean_candles) USING (symbol, timestamp)
LEFT JOIN (SELECT symbol, timestamp, value AS paid FROM hourly_feed_values WHERE feed = 'fundingRate')
    USING (symbol, timestamp)
