-- uses: build_symbol_metadata
SELECT * FROM build_symbol_metadata WHERE first_trade_time IS NOT NULL
