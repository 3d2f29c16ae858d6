-- uses: build_symbol_metadata
SELECT * FROM build_symbol_metadata
