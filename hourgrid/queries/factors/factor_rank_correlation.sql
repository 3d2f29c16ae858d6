-- uses: research_panel
WITH settings AS (
    FROM (VALUES ('mom_24h'), ('funding_rate'), ('ret_1h')) AS factors(factor),
         (VALUES (1), (8), (24)) AS horizons(horizon_hours)
), pairs AS (
    SELECT factor, horizon_hours, here.timestamp,
           CASE factor WHEN 'mom_24h' THEN here.momentum WHEN 'ret_1h' THEN here.ret_1h ELSE here.funding_rate END AS x,
           ahead.close / nullif(here.close, 0) - 1 AS y
    FROM settings
    CROSS JOIN research_panel AS here
    JOIN research_panel AS ahead
        ON ahead.symbol = here.symbol AND ahead.timestamp = here.timestamp + to_hours(horizon_hours)
    WHERE here.is_active AND x IS NOT NULL AND y IS NOT NULL
), ranked AS (
    SELECT *, (rank() OVER by_x + count(*) OVER by_x) / 2 AS x_rank,
              (rank() OVER by_y + count(*) OVER by_y) / 2 AS y_rank
    FROM pairs
    WINDOW by_x AS (PARTITION BY factor, horizon_hours, timestamp ORDER BY x),
           by_y AS (PARTITION BY factor, horizon_hours, timestamp ORDER BY y)
), scores AS (
    SELECT factor, horizon_hours, corr(x_rank, y_rank) AS score
    FROM ranked
    GROUP BY factor, horizon_hours, timestamp
    HAVING count(*) >= 5 AND count(DISTINCT x) > 1 AND count(DISTINCT y) > 1
)
SELECT factor, horizon_hours, count(score) AS hours, avg(score) AS mean_ic, stddev_samp(score) AS std_ic
FROM settings LEFT JOIN scores USING (factor, horizon_hours)
GROUP BY ALL
