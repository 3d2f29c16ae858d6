-- uses: trend_books
SELECT * EXCLUDE (fast_hours, slow_hours),
       CASE WHEN fwd_ret_1h IS NOT NULL THEN product(1 + fwd_ret_1h) OVER history END AS cum_bh_return,
       CASE WHEN fwd_ret_1h IS NOT NULL THEN product(1 + strat_return) OVER history END AS cum_strat_return
FROM trend_books
WHERE fast_hours = 24 AND slow_hours = 168
WINDOW history AS (PARTITION BY symbol ORDER BY timestamp)
