-- The true counts that the approximate coverage report estimates.
-- uses: feed_lines
SELECT feed, coalesce(month, '*') AS month, count(*) AS row_count, count(DISTINCT symbol) AS symbols,
       count(DISTINCT (symbol, date_trunc('hour', time))) AS symbol_hours
FROM (SELECT *, strftime(time, '%Y-%m') AS month FROM feed_lines WHERE time IS NOT NULL) AS lines
GROUP BY feed, ROLLUP (lines.month)
