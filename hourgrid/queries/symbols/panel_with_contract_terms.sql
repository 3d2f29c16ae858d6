-- uses: build_hourly_panel, contract_spec_history
SELECT panel.*, version AS spec_version, status, tick_size, lot_size
FROM build_hourly_panel AS panel
LEFT JOIN contract_spec_history AS terms
    ON terms.symbol = panel.symbol
    AND epoch_us(valid_from) <= epoch_us(timestamp)
    AND epoch_us(timestamp) < coalesce(epoch_us(valid_to), 1e18::BIGINT)
