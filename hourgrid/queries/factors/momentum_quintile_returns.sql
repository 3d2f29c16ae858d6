-- uses: research_panel
SELECT timestamp, (5 * place // peers + 1)::INT AS quintile, count(*) AS symbols,
       if(abs(avg(momentum)) < 1e-12, 0, avg(momentum)) AS mean_momentum,
       if(abs(avg(fwd_ret_1h)) < 1e-12, 0, avg(fwd_ret_1h)) AS mean_fwd_ret
FROM (
    SELECT *, row_number() OVER (PARTITION BY timestamp ORDER BY momentum, symbol) - 1 AS place,
           count(*) OVER (PARTITION BY timestamp) AS peers
    FROM research_panel
    WHERE is_active AND momentum IS NOT NULL
)
WHERE peers >= 5
GROUP BY ALL
