-- uses: read_universe, latest_candle_day
WITH wanted AS (
    SELECT symbol, feed, day::DATE AS day, feed || '/' || symbol || '/' || symbol || '-' || tag || '-' AS stem
    FROM read_universe,
         (VALUES ('klines', '1h'), ('markPrice', '1h'), ('fundingRate', 'fundingRate'), ('openInterest', 'metrics'))
             AS feeds(feed, tag),
         (SELECT unnest(generate_series(DATE '2022-01-01', end_date, INTERVAL 1 DAY)) AS day FROM latest_candle_day)
), present AS (
    SELECT path FROM archive_listing WHERE size_bytes > 0
)
SELECT symbol, feed, day,
       CASE WHEN monthly.path IS NOT NULL THEN 'monthly' WHEN daily.path IS NOT NULL THEN 'daily' ELSE 'missing' END
           AS source,
       coalesce(monthly.path, daily.path) AS path
FROM wanted
LEFT JOIN present AS monthly ON monthly.path = if(feed <> 'openInterest', stem || strftime(day, '%Y-%m.zip'), NULL)
LEFT JOIN present AS daily ON daily.path = stem || strftime(day, '%Y-%m-%d.zip')
