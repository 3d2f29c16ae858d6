-- uses: build_hourly_panel
SELECT symbol, timestamp,
       if(is_filled, known, open) AS open, if(is_filled, known, high) AS high, if(is_filled, known, low) AS low,
       if(is_filled, known, close) AS close, if(is_filled, 0, volume) AS volume, is_active, is_filled
FROM (
    SELECT *, last_value(close IGNORE NULLS) OVER (PARTITION BY symbol ORDER BY timestamp) AS known,
           is_active AND data_quality IS NULL AND known IS NOT NULL AS is_filled
    FROM build_hourly_panel
)
