-- uses: research_panel
SELECT * EXCLUDE (total), if(abs(total) < 1e-12, 0, total) AS total_rate,
       if(abs(total * 8760 / active_hours) < 1e-12, 0, total * 8760 / active_hours) AS annual_rate
FROM (
    SELECT symbol, strftime(timestamp, '%Y-%m') AS month, count(*) AS active_hours, count(paid) AS payments,
           count(*) FILTER (paid > 0) AS positive_payments, coalesce(sum(paid), 0) AS total
    FROM research_panel
    WHERE is_active
    GROUP BY ALL
)
