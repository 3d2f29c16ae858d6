-- uses: read_universe, latest_candle_day
WITH latest AS (
    FROM cache_entries QUALIFY row_number() OVER (PARTITION BY symbol ORDER BY written_at DESC, entry_id DESC) = 1
), files AS (
    SELECT parts[2] AS owner, modified_at
    FROM (SELECT *, string_split(path, '/') AS parts FROM archive_listing)
    WHERE len(parts) = 3 AND parts[1] IN ('klines', 'markPrice', 'fundingRate', 'openInterest')
      AND ends_with(path, '.zip') AND size_bytes > 0
)
SELECT *, reason <> 'fresh' AS rebuild
FROM (
    SELECT symbol, entry_id,
           CASE WHEN entry_id IS NULL THEN 'missing'
                WHEN code_version IS DISTINCT FROM '1.10' THEN 'version'
                WHEN row_count IS NULL OR null_open_count IS NULL THEN 'unreadable'
                WHEN row_count = null_open_count THEN 'empty'
                WHEN cutoff IS NULL OR cutoff IS DISTINCT FROM (SELECT end_date FROM latest_candle_day) THEN 'range'
                WHEN EXISTS (FROM files WHERE owner = symbol AND modified_at > written_at) THEN 'new_files'
                ELSE 'fresh' END AS reason
    FROM read_universe LEFT JOIN latest USING (symbol)
)
