-- uses: feed_lines
WITH lines AS (
    SELECT feed, symbol, path, line_no, time, value, count(*) AS copies FROM feed_lines GROUP BY ALL
), ordered AS (
    SELECT *, lag(time) OVER (PARTITION BY feed, symbol, path, time IS NULL ORDER BY line_no) AS previous FROM lines
)
SELECT feed, symbol, count(*) AS line_count, sum(copies - 1)::BIGINT AS repeated_rows,
       count(*) - count(time) AS unusable_lines,
       count(time) - count(DISTINCT time) AS duplicate_times,
       count(*) FILTER (time < previous) AS out_of_order,
       count(time) FILTER (value IS NULL) AS missing_values,
       count(time) FILTER (value < 0 AND feed <> 'fundingRate') AS negative_values
FROM ordered
GROUP BY ALL
