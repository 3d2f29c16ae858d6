-- uses: build_hourly_panel
WITH returns AS (
    SELECT symbol, timestamp, ret_1h, data_quality FROM build_hourly_panel WHERE is_active AND ret_1h IS NOT NULL
), centred AS (
    FROM returns JOIN (SELECT symbol, median(ret_1h) AS median_ret FROM returns GROUP BY symbol) USING (symbol)
)
SELECT *, (ret_1h - median_ret) / mad AS score
FROM centred JOIN (SELECT symbol, median(abs(ret_1h - median_ret)) AS mad FROM centred GROUP BY symbol) USING (symbol)
WHERE mad > 0 AND abs(score) > 15
