-- uses: clean_candles, hourly_feed_values
SELECT symbol, timestamp, close, value AS mark_price, close / value - 1 AS basis, abs(basis) > 0.01 AS is_alert
FROM clean_candles JOIN hourly_feed_values USING (symbol, timestamp)
WHERE feed = 'markPrice' AND close > 0 AND value > 0
