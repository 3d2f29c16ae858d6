-- uses: read_universe, symbol_activity, contract_specs
WITH symbols AS (
    SELECT * EXCLUDE (place)
    FROM read_universe LEFT JOIN (FROM symbol_activity WHERE first_trade_time IS NOT NULL) USING (symbol)
)
SELECT * FROM contract_specs JOIN symbols USING (symbol)
UNION ALL BY NAME
SELECT *, replace(symbol, 'USDT', '') AS base_asset, 'USDT' AS quote_asset, 'USDT' AS margin_asset,
       'PERPETUAL' AS contract_type, first_trade_time AS listing_time, last_trade_time AS delivery_time,
       'DELISTED' AS status
FROM symbols ANTI JOIN contract_specs USING (symbol)
