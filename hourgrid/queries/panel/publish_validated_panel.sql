-- uses: build_hourly_panel, gap_report
SELECT symbol, timestamp, 'high' AS check_name, high AS value, 'warning' AS severity
FROM build_hourly_panel WHERE is_active AND (high < open OR high < low OR high < close)
UNION ALL
SELECT symbol, timestamp, 'low', low, 'warning'
FROM build_hourly_panel WHERE is_active AND (low > open OR low > high OR low > close)
UNION ALL
SELECT symbol, timestamp, 'volume', volume, 'logged' FROM build_hourly_panel WHERE volume < 0
UNION ALL
SELECT symbol, timestamp, 'open_interest', open_interest, 'logged' FROM build_hourly_panel WHERE open_interest < 0
UNION ALL
SELECT symbol, gap_start, 'gap', missing_hours, severity FROM gap_report
