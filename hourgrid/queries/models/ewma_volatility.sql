-- uses: build_hourly_panel
WITH RECURSIVE returns AS (
    SELECT symbol, timestamp, ret_1h, row_number() OVER (PARTITION BY symbol ORDER BY timestamp) AS step
    FROM build_hourly_panel
    WHERE is_active AND ret_1h IS NOT NULL
), filtered AS (
    SELECT symbol, timestamp, step, ret_1h * ret_1h AS variance, NULL::DOUBLE AS scaled_ret FROM returns WHERE step = 1
    UNION ALL
    SELECT r.symbol, r.timestamp, r.step, 0.94 * variance + 0.06 * ret_1h * ret_1h, ret_1h / nullif(sqrt(variance), 0)
    FROM filtered AS f JOIN returns AS r ON r.symbol = f.symbol AND r.step = f.step + 1
)
SELECT symbol, timestamp, sqrt(variance) AS ewma_vol, scaled_ret FROM filtered
