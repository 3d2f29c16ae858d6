-- uses: build_hourly_panel
SELECT symbol, count(*) AS row_count, count(*) - count(open) AS null_open_count, count(open) = 0 AS is_empty
FROM build_hourly_panel
GROUP BY symbol
