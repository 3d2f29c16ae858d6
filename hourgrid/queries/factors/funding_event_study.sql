-- uses: research_panel
WITH payments AS (
    SELECT symbol, timestamp, unnest(generate_series(-8, 8))::INT AS offset_hours,
           CASE WHEN paid >= 0.0005 THEN 'high' WHEN paid <= -0.0005 THEN 'low' ELSE 'normal' END AS band
    FROM research_panel
    WHERE is_active AND paid IS NOT NULL
)
SELECT band, offset_hours, count(*) AS observations, avg(ret_1h) AS mean_ret, stddev_samp(ret_1h) AS std_ret
FROM payments
JOIN research_panel AS panel
    ON panel.symbol = payments.symbol AND panel.timestamp = payments.timestamp + to_hours(offset_hours)
WHERE is_active AND ret_1h IS NOT NULL
GROUP BY ALL
