-- uses: side_lines
SELECT symbol, date_trunc('hour', time) AS timestamp, count(*) AS samples,
       first(value ORDER BY time, path, line_no) AS oi_open, max(value) AS oi_high, min(value) AS oi_low,
       last(value ORDER BY time, path, line_no) AS oi_close, avg(value) AS oi_mean
FROM (SELECT DISTINCT symbol, time, path, line_no, value FROM side_lines WHERE feed = 'openInterest')
WHERE time IS NOT NULL AND value >= 0
GROUP BY ALL
