-- The exact description of every numeric panel column, and of the VWAP deviation under each notional.
-- uses: research_panel
WITH cells AS (
    SELECT column_name, value
    FROM (
        SELECT * EXCLUDE (timestamp, data_quality, symbol, is_active, quote_volume, paid, momentum),
               close / nullif(dollar_volume / nullif(volume, 0), 0) - 1 AS "vwap:dollar_volume",
               close / nullif(quote_volume / nullif(volume, 0), 0) - 1 AS "vwap:quote_volume"
        FROM research_panel
    ) UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(*)))
), figures AS (
    SELECT column_name, count(value) AS value_count, count(*) - count(value) AS null_count, avg(value) AS mean,
           stddev_samp(value) AS std, list(value ORDER BY value) FILTER (value IS NOT NULL) AS ascending
    FROM cells
    GROUP BY column_name
)
SELECT * EXCLUDE (ascending), ascending[1] AS minimum,
       ascending[1 + (value_count + 1) // 4] AS p25,
       ascending[1 + value_count // 2] AS p50,
       ascending[1 + (3 * value_count - 1) // 4] AS p75,
       ascending[-1] AS maximum
FROM figures
