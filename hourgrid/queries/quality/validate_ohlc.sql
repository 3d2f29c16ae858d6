-- uses: build_hourly_panel
SELECT symbol, count(*) AS active_rows,
       count(*) FILTER (high < open OR high < low OR high < close) AS high_faults,
       count(*) FILTER (low > open OR low > high OR low > close) AS low_faults,
       high_faults = 0 AS high_ok, low_faults = 0 AS low_ok
FROM build_hourly_panel
WHERE is_active
GROUP BY symbol
