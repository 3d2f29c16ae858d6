-- uses: build_hourly_panel
SELECT symbol, timestamp,
       interest / lag(interest, 24) OVER history - 1 AS oi_change_24h,
       price / lag(price, 24) OVER history - 1 AS price_change_24h,
       CASE WHEN mark_price > 0 THEN price / mark_price - 1 END AS basis,
       interest / sum(interest) FILTER (is_active) OVER (PARTITION BY timestamp) AS oi_share,
       CASE WHEN price_change_24h > 0 AND oi_change_24h > 0 THEN 'new_longs'
            WHEN price_change_24h < 0 AND oi_change_24h > 0 THEN 'new_shorts'
            WHEN price_change_24h > 0 AND oi_change_24h < 0 THEN 'shorts_closing'
            WHEN price_change_24h < 0 AND oi_change_24h < 0 THEN 'longs_closing'
            WHEN price_change_24h + oi_change_24h IS NOT NULL THEN 'flat' END AS regime
FROM (
    SELECT *, if(open_interest > 0, open_interest, NULL) AS interest, if(close > 0, close, NULL) AS price
    FROM build_hourly_panel
)
WINDOW history AS (PARTITION BY symbol ORDER BY timestamp)
QUALIFY is_active
