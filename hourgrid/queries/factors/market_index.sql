-- uses: build_hourly_panel
WITH hourly AS (
    SELECT timestamp, count(ret_1h) FILTER (is_active) AS members, avg(ret_1h) FILTER (is_active) AS plain,
           sum(ret_1h * weight) FILTER (is_active AND weight > 0)
               / sum(weight) FILTER (is_active AND weight > 0 AND ret_1h IS NOT NULL) AS weighted
    FROM (SELECT *, lag(open_interest) OVER (PARTITION BY symbol ORDER BY timestamp) AS weight FROM build_hourly_panel)
    GROUP BY timestamp
)
SELECT timestamp, members,
       if(abs(plain) < 1e-15, 0, plain) AS equal_ret, if(abs(weighted) < 1e-15, 0, weighted) AS weighted_ret,
       100 * product(1 + coalesce(plain, 0)) OVER (ORDER BY timestamp) AS equal_level,
       100 * product(1 + coalesce(weighted, 0)) OVER (ORDER BY timestamp) AS weighted_level
FROM hourly
