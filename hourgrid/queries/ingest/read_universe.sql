SELECT symbol, row_number() OVER (ORDER BY symbol) AS place
FROM (SELECT DISTINCT unnest(regexp_split_to_array(body, '[,\p{Z}\x{9}-\x{D}\x{85}]+')) AS symbol FROM symbol_lists)
WHERE symbol <> '' AND NOT starts_with(symbol, '#')
