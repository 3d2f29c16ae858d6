-- uses: build_hourly_panel
WITH observations AS (
    SELECT symbol, timestamp, ret_1h, avg(ret_1h) OVER (PARTITION BY timestamp) AS market
    FROM build_hourly_panel
    WHERE is_active AND ret_1h IS NOT NULL
), fitted AS (
    SELECT *, count(*) OVER past AS history_hours,
           CASE WHEN history_hours >= 72 AND min(market) OVER past < max(market) OVER past
                THEN regr_slope(ret_1h, market) OVER past END AS slope,
           ret_1h - slope * market AS residual
    FROM observations
    WINDOW past AS (
        PARTITION BY symbol ORDER BY timestamp RANGE BETWEEN INTERVAL 168 HOUR PRECEDING AND INTERVAL 1 HOUR PRECEDING
    )
)
SELECT symbol, timestamp, if(abs(market) < 1e-12, 0, market) AS market_ret, history_hours,
       if(abs(slope) < 1e-12, 0, slope) AS beta, if(abs(residual) < 1e-12, 0, residual) AS residual_ret
FROM fitted
