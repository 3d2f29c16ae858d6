-- uses: build_hourly_panel
SELECT * FROM build_hourly_panel
