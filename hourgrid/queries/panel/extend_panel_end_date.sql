-- uses: panel_runs, build_hourly_panel
WITH old AS (SELECT * EXCLUDE (run) FROM panel_runs WHERE run = 'week_earlier')
SELECT changed.*, CASE WHEN old.symbol IS NULL THEN 'inserted' ELSE 'updated' END AS change
FROM (SELECT * FROM build_hourly_panel EXCEPT SELECT * FROM old) AS changed
LEFT JOIN old ON old.symbol = changed.symbol AND old.timestamp = changed.timestamp
