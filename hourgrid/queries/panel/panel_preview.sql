-- uses: build_hourly_panel, build_symbol_metadata
SELECT ends.*, status, listing_time
FROM (
    SELECT 'head' AS side, (row_number() OVER (ORDER BY symbol, timestamp))::INT AS place, * FROM build_hourly_panel
    UNION ALL
    SELECT 'tail', (row_number() OVER (ORDER BY symbol DESC, timestamp DESC))::INT, * FROM build_hourly_panel
) AS ends
JOIN build_symbol_metadata USING (symbol)
WHERE place <= 5
