-- The panel in full, as a trial, a week shorter, without the files that came late, and as of three days earlier.
-- uses: read_universe, candle_lines, side_lines, latest_candle_day
WITH runs AS (
    SELECT 'full' AS run, end_date, NULL::BIGINT AS cap, NULL::DATE AS late_from FROM latest_candle_day
    UNION ALL SELECT 'trial', DATE '2022-01-05', 2, NULL
    UNION ALL SELECT 'week_earlier', end_date - 7, NULL, NULL FROM latest_candle_day
    UNION ALL SELECT 'without_late', end_date, NULL, end_date + 2 FROM latest_candle_day
    UNION ALL SELECT 'days_earlier', max(time)::DATE, NULL, end_date - 3 FROM candle_lines, latest_candle_day
              WHERE epoch_us(fetched_at) < epoch_us((end_date - 3)::TIMESTAMP) GROUP BY end_date
), candles AS (
    SELECT run, symbol, date_trunc('hour', time) AS timestamp, open, high, low, close, volume,
           CASE WHEN high < open OR high < low OR high < close OR low > open OR low > close OR volume < 0
                THEN 'ohlc_violation' ELSE 'ok' END AS data_quality
    FROM candle_lines, runs
    WHERE time IS NOT NULL AND (late_from IS NULL OR epoch_us(fetched_at) < epoch_us(late_from::TIMESTAMP))
    QUALIFY row_number() OVER (PARTITION BY run, symbol, timestamp ORDER BY path DESC, line_no DESC) = 1
), sides AS (
    SELECT run, symbol, timestamp,
           max(value) FILTER (feed = 'fundingRate') AS funding_rate,
           max(value) FILTER (feed = 'markPrice') AS mark_price,
           max(value) FILTER (feed = 'openInterest') AS open_interest
    FROM (
        SELECT run, feed, symbol, date_trunc('hour', time) AS timestamp, value
        FROM side_lines, runs
        WHERE time IS NOT NULL AND (late_from IS NULL OR epoch_us(fetched_at) < epoch_us(late_from::TIMESTAMP))
        QUALIFY row_number() OVER (PARTITION BY run, feed, symbol, timestamp ORDER BY path DESC, line_no DESC) = 1
    )
    GROUP BY ALL
), grid AS (
    SELECT run, symbol,
           unnest(generate_series(TIMESTAMP '2022-01-01', end_date + INTERVAL 22 HOUR, INTERVAL 1 HOUR)) AS timestamp
    FROM (SELECT DISTINCT run, symbol FROM candles) JOIN runs USING (run) JOIN read_universe USING (symbol)
    WHERE cap IS NULL OR place <= cap
), filled AS (
    SELECT run, timestamp, open, high, low, close, volume, data_quality,
           last_value(funding_rate IGNORE NULLS) OVER past AS funding_rate,
           last_value(mark_price IGNORE NULLS) OVER past AS mark_price,
           last_value(open_interest IGNORE NULLS) OVER past AS open_interest,
           symbol,
           coalesce(bool_or(volume > 0) OVER past AND bool_or(volume > 0) OVER future, false) AS is_active
    FROM grid LEFT JOIN candles USING (run, symbol, timestamp) LEFT JOIN sides USING (run, symbol, timestamp)
    WINDOW past AS (PARTITION BY run, symbol ORDER BY timestamp),
           future AS (PARTITION BY run, symbol ORDER BY timestamp DESC)
)
SELECT *,
       close * volume AS dollar_volume,
       lead(funding_rate) OVER history AS next_funding_rate,
       close / nullif(lag(close) OVER history, 0) - 1 AS ret_1h,
       lead(close) OVER history / nullif(close, 0) - 1 AS fwd_ret_1h
FROM filled
WINDOW history AS (PARTITION BY run, symbol ORDER BY timestamp)
