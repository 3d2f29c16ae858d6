-- Every qualifying pair of symbols, in both directions.
-- uses: build_hourly_panel
WITH returns AS (SELECT symbol, timestamp, ret_1h FROM build_hourly_panel WHERE is_active AND ret_1h IS NOT NULL)
SELECT a.symbol, b.symbol AS neighbour, corr(a.ret_1h, b.ret_1h ORDER BY a.timestamp) AS correlation,
       count(*) AS common_hours
FROM returns AS a JOIN returns AS b ON a.timestamp = b.timestamp AND a.symbol <> b.symbol
GROUP BY ALL
HAVING count(*) >= 100 AND min(a.ret_1h) < max(a.ret_1h) AND min(b.ret_1h) < max(b.ret_1h)
