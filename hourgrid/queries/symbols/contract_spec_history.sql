-- uses: spec_observations
WITH observed AS (
    SELECT symbol, make_timestamp(epoch_us(fetched_at)) AS seen, status, tick_size, lot_size, min_qty, min_notional,
           (status, tick_size, lot_size, min_qty, min_notional) AS terms
    FROM spec_observations
    QUALIFY row_number() OVER (PARTITION BY symbol, fetched_at ORDER BY payload_id DESC, list_position DESC) = 1
), numbered AS (
    SELECT *, count(*) FILTER (opens) OVER (PARTITION BY symbol ORDER BY seen) AS version
    FROM (SELECT *, terms IS DISTINCT FROM lag(terms) OVER (PARTITION BY symbol ORDER BY seen) AS opens FROM observed)
)
SELECT symbol, version, min(seen) AS valid_from,
       lead(min(seen)) OVER (PARTITION BY symbol ORDER BY version) AS valid_to,
       status, tick_size, lot_size, min_qty, min_notional, count(*) AS observations
FROM numbered
GROUP BY symbol, version, status, tick_size, lot_size, min_qty, min_notional
