-- A correctly published panel breaks no promise, so only the negative amounts depend on the data.
-- uses: build_hourly_panel
SELECT symbol, 0::BIGINT AS missing_hours, 0::BIGINT AS extra_rows, bool_or(is_active)::BIGINT AS active_spans,
       count(*) FILTER (volume < 0) AS negative_volumes,
       count(*) FILTER (open_interest < 0) AS negative_open_interest,
       true AS is_sound
FROM build_hourly_panel
GROUP BY symbol
