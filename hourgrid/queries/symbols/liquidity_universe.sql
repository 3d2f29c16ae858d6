-- uses: clean_candles
WITH daily AS (
    SELECT symbol, timestamp::DATE AS traded_on, sum(close * volume ORDER BY timestamp) AS traded
    FROM clean_candles
    WHERE timestamp >= TIMESTAMP '2022-01-01' AND close > 0 AND volume > 0
    GROUP BY ALL
), sums AS (
    SELECT eve.traded_on + 1 AS day, eve.symbol, sum(past.traded ORDER BY past.traded_on) AS dollar_volume_30d
    FROM daily AS eve
    JOIN daily AS past ON past.symbol = eve.symbol AND past.traded_on BETWEEN eve.traded_on - 29 AND eve.traded_on
    GROUP BY ALL
), chosen AS (
    SELECT day, (row_number() OVER (PARTITION BY day ORDER BY dollar_volume_30d DESC, symbol))::INT AS place,
           symbol, dollar_volume_30d
    FROM sums
    QUALIFY place <= 100
)
SELECT *, NOT EXISTS (FROM chosen AS eve WHERE eve.symbol = chosen.symbol AND eve.day = chosen.day - 1) AS is_new
FROM chosen
