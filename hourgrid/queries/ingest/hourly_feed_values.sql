-- uses: side_lines
SELECT feed, symbol, timestamp, value, count(*) OVER (PARTITION BY feed, symbol, timestamp) AS line_count
FROM (
    SELECT DISTINCT feed, symbol, date_trunc('hour', time) AS timestamp, path, line_no, value
    FROM side_lines
    WHERE time IS NOT NULL
)
QUALIFY row_number() OVER (PARTITION BY feed, symbol, timestamp ORDER BY path DESC, line_no DESC) = 1
