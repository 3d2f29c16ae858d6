-- uses: candle_lines
SELECT symbol, date_trunc('hour', time) AS timestamp,
       count(DISTINCT (path, line_no)) AS line_count, count(DISTINCT path) AS file_count,
       count(DISTINCT (open, high, low, close, volume)) AS version_count,
       max(path) AS winning_path, min(close) AS min_close, max(close) AS max_close
FROM candle_lines
WHERE time IS NOT NULL
GROUP BY ALL
HAVING version_count > 1
