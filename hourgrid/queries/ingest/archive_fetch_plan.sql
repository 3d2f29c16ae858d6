-- uses: archive_coverage, latest_candle_day
SELECT symbol, feed,
       format('{0}/{1}/{1}-{2}-{3}.zip', feed, symbol,
              CASE feed WHEN 'openInterest' THEN 'metrics' WHEN 'fundingRate' THEN feed ELSE '1h' END,
              if(feed <> 'openInterest' AND last_day(day) <= end_date, strftime(day, '%Y-%m'), day::VARCHAR)) AS path,
       min(day) AS first_missing_day, count(*) AS missing_days
FROM archive_coverage, latest_candle_day
WHERE source = 'missing'
GROUP BY 1, 2, 3
