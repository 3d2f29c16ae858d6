-- uses: candle_lines, side_lines
SELECT 'klines' AS feed, symbol, path, line_no, fetched_at, time, volume AS value FROM candle_lines
UNION ALL
SELECT * FROM side_lines
