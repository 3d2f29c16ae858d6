-- uses: candle_lines
SELECT symbol, date_trunc('hour', time) AS timestamp, open, high, low, close, volume, quote_volume,
       CASE WHEN high < open OR high < low OR high < close OR low > open OR low > close OR volume < 0
            THEN 'ohlc_violation' ELSE 'ok' END AS data_quality,
       path, line_no
FROM candle_lines
WHERE time IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY symbol, timestamp ORDER BY path DESC, line_no DESC) = 1
