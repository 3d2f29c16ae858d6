-- uses: build_hourly_panel, latest_candle_day
WITH active_days AS (
    SELECT symbol, timestamp::DATE AS day, product(1 + ret_1h) - 1 AS ret
    FROM build_hourly_panel
    WHERE is_active
    GROUP BY ALL
), lives AS (
    SELECT symbol, min(day) AS first_day, max(day) AS last_day,
           max(day) = (SELECT end_date FROM latest_candle_day) AS survives
    FROM active_days
    GROUP BY symbol
)
SELECT day, count(symbol) AS active_symbols, count(*) FILTER (day = first_day) AS listings,
       count(*) FILTER (day = last_day AND NOT survives) AS delistings,
       avg(ret) AS all_ret, avg(ret) FILTER (survives) AS survivor_ret
FROM (SELECT DISTINCT timestamp::DATE AS day FROM build_hourly_panel)
LEFT JOIN (FROM active_days JOIN lives USING (symbol)) USING (day)
GROUP BY day
