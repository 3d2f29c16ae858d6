-- uses: research_panel
SELECT symbol, timestamp, close, funding_rate, if(abs(momentum) < 1e-15, 0, momentum) AS mom_24h,
       if(abs(average) < 1e-15, 0, average) AS avg_funding_8h, fwd_ret_1h
FROM (
    SELECT *, (lag(coalesce(funding_rate, 0), 2) OVER history + lag(coalesce(funding_rate, 0)) OVER history
               + coalesce(funding_rate, 0)) / 3 AS average
    FROM research_panel
    WINDOW history AS (PARTITION BY symbol ORDER BY timestamp)
)
WHERE is_active
