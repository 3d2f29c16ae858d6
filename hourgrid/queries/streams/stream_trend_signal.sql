-- uses: clean_candles
WITH averages AS (
    SELECT symbol, max(timestamp) AS timestamp, max(close) FILTER (age = 0) AS close,
           CASE WHEN count(close) FILTER (age < 24) = 24 THEN avg(close) FILTER (age < 24) END AS sma_fast,
           CASE WHEN count(close) FILTER (age < 168) = 168 THEN avg(close) FILTER (age < 168) END AS sma_slow
    FROM (SELECT *, date_diff('hour', timestamp, max(timestamp) OVER (PARTITION BY symbol)) AS age FROM clean_candles)
    GROUP BY symbol
)
SELECT *, CASE WHEN abs(sma_fast - sma_slow) <= 1e-9 * abs(sma_slow) THEN 0
               WHEN sma_fast > sma_slow THEN 1 WHEN sma_fast < sma_slow THEN -1 END::DOUBLE AS target_position
FROM averages
