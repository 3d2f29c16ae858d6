-- Every entry of every valid answer of the specification service, typed.
WITH lists AS (
    SELECT fetched_at, payload_id, json_extract(if(json_valid(body), body, NULL), '$.symbols[*]') AS entries
    FROM exchange_info
), entries AS (
    SELECT fetched_at, payload_id, unnest(entries) AS entry, generate_subscripts(entries, 1) AS list_position FROM lists
), limits AS (
    SELECT *, json_extract(entry, '$.filters[*]') AS filters,
           [f FOR f IN filters IF (f ->> 'filterType') = 'PRICE_FILTER'][-1] AS price,
           [f FOR f IN filters IF (f ->> 'filterType') = 'LOT_SIZE'][-1] AS lot,
           [f FOR f IN filters IF (f ->> 'filterType') = 'MIN_NOTIONAL'][-1] AS notional
    FROM entries
)
SELECT fetched_at, payload_id, list_position,
       entry ->> 'symbol' AS symbol, entry ->> 'baseAsset' AS base_asset, entry ->> 'quoteAsset' AS quote_asset,
       entry ->> 'marginAsset' AS margin_asset, entry ->> 'contractType' AS contract_type,
       epoch_ms(nullif(TRY_CAST(entry ->> 'onboardDate' AS BIGINT), 0)) AS listing_time,
       epoch_ms(nullif(TRY_CAST(entry ->> 'deliveryDate' AS BIGINT), 0)) AS delivery_time,
       entry ->> 'status' AS status,
       TRY_CAST(price ->> 'tickSize' AS DOUBLE) AS tick_size,
       TRY_CAST(lot ->> 'stepSize' AS DOUBLE) AS lot_size,
       TRY_CAST(lot ->> 'minQty' AS DOUBLE) AS min_qty,
       CASE WHEN NOT json_exists(notional, '$.notional') THEN 0 ELSE TRY_CAST(notional ->> 'notional' AS DOUBLE) END
           AS min_notional
FROM limits
WHERE (entry ->> 'symbol') IS NOT NULL
