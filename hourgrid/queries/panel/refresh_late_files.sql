-- uses: panel_runs, build_hourly_panel, feed_lines, latest_candle_day
WITH old AS (
    SELECT * EXCLUDE (run) FROM panel_runs WHERE run = 'without_late'
), late AS (
    SELECT symbol, count(DISTINCT (feed, path, line_no)) AS late_lines
    FROM feed_lines, latest_candle_day
    WHERE epoch_us(fetched_at) >= epoch_us((end_date + 2)::TIMESTAMP)
    GROUP BY symbol
), changed AS (
    SELECT symbol, count(*) AS changed_rows
    FROM (SELECT * FROM build_hourly_panel EXCEPT SELECT * FROM old)
    GROUP BY symbol
)
SELECT symbol,
       CASE WHEN symbol NOT IN (SELECT symbol FROM old) THEN 'added'
            WHEN late_lines > 0 THEN 'rebuilt' ELSE 'reused' END AS action,
       coalesce(late_lines, 0) AS late_lines, row_count, coalesce(changed_rows, 0) AS changed_rows
FROM (SELECT symbol, count(*) AS row_count FROM build_hourly_panel GROUP BY symbol)
LEFT JOIN late USING (symbol)
LEFT JOIN changed USING (symbol)
