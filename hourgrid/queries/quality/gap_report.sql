-- uses: build_hourly_panel
SELECT symbol, min(timestamp) AS gap_start, max(timestamp) AS gap_end, count(*) AS missing_hours,
       if(count(*) > 6, 'warning', 'logged') AS severity
FROM (
    SELECT *, count(data_quality) OVER (PARTITION BY symbol ORDER BY timestamp) AS candles_so_far
    FROM build_hourly_panel
)
WHERE is_active AND data_quality IS NULL
GROUP BY symbol, candles_so_far
HAVING count(*) > 4
