-- uses: panel_runs, build_hourly_panel, build_symbol_metadata, read_universe, spec_observations, latest_candle_day
WITH old AS (
    SELECT * EXCLUDE (run) FROM panel_runs WHERE run = 'days_earlier'
), old_specs AS (
    SELECT * EXCLUDE (fetched_at, payload_id, list_position, end_date)
    FROM spec_observations, latest_candle_day
    WHERE epoch_us(fetched_at) < epoch_us((end_date - 3)::TIMESTAMP)
    QUALIFY row_number() OVER (PARTITION BY symbol ORDER BY fetched_at DESC, payload_id DESC, list_position DESC) = 1
), old_symbols AS (
    SELECT * EXCLUDE (place)
    FROM read_universe LEFT JOIN (
        SELECT symbol,
               min(timestamp) FILTER (is_active) AS first_trade_time,
               max(timestamp) FILTER (is_active) AS last_trade_time,
               min(timestamp) FILTER (funding_rate IS NOT NULL) AS first_funding_time
        FROM old GROUP BY symbol HAVING bool_or(is_active)
    ) USING (symbol)
    WHERE EXISTS (FROM old)
), old_table AS (
    SELECT * FROM old_specs JOIN old_symbols USING (symbol)
    UNION ALL BY NAME
    SELECT *, replace(symbol, 'USDT', '') AS base_asset, 'USDT' AS quote_asset, 'USDT' AS margin_asset,
           'PERPETUAL' AS contract_type, first_trade_time AS listing_time, last_trade_time AS delivery_time,
           'DELISTED' AS status
    FROM old_symbols ANTI JOIN old_specs USING (symbol)
), changed AS (
    SELECT symbol, count(*) AS changed_rows FROM (FROM build_hourly_panel EXCEPT FROM old) GROUP BY symbol
)
SELECT current.*,
       symbol IN (SELECT symbol FROM (FROM build_symbol_metadata EXCEPT FROM old_table)) AS metadata_changed,
       coalesce(changed_rows, 0) AS changed_rows
FROM build_symbol_metadata AS current LEFT JOIN changed USING (symbol)
WHERE EXISTS (FROM build_hourly_panel)
