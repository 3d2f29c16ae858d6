-- Every row of the candle table, with a null time where it is unusable and nulls for NaN and infinities.
SELECT symbol, path, line_no, fetched_at,
       CASE WHEN open_time >= 1577836800000 AND open_time < 1893456000000 THEN epoch_ms(open_time) END AS time,
       CASE WHEN isfinite(open) THEN open END AS open,
       CASE WHEN isfinite(high) THEN high END AS high,
       CASE WHEN isfinite(low) THEN low END AS low,
       CASE WHEN isfinite(close) THEN close END AS close,
       CASE WHEN isfinite(volume) THEN volume END AS volume,
       CASE WHEN isfinite(quote_volume) THEN quote_volume END AS quote_volume
FROM klines
