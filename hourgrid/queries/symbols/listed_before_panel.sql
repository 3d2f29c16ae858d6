-- uses: build_hourly_panel, build_symbol_metadata
SELECT *
FROM build_hourly_panel
WHERE symbol IN (SELECT symbol FROM build_symbol_metadata WHERE listing_time < TIMESTAMP '2022-06-01')
