-- uses: build_hourly_panel, hourly_feed_values
WITH wanted AS (
    SELECT symbol, timestamp, unnest(['fundingRate', 'markPrice', 'openInterest']) AS feed
    FROM build_hourly_panel
    WHERE is_active
), aged AS (
    SELECT w.symbol, w.feed, date_diff('hour', s.timestamp, w.timestamp) AS age
    FROM wanted AS w
    ASOF LEFT JOIN (FROM hourly_feed_values WHERE value IS NOT NULL AND timestamp >= TIMESTAMP '2022-01-01') AS s
        ON s.symbol = w.symbol AND s.feed = w.feed AND s.timestamp <= w.timestamp
)
SELECT symbol, feed, count(*) FILTER (age = 0) AS observed_hours, count(*) FILTER (age > 0) AS carried_hours,
       count(*) - count(age) AS unfilled_hours, max(age) AS max_age_hours, avg(age) AS mean_age_hours
FROM aged
GROUP BY ALL
