-- uses: trend_books
SELECT symbol, fast_hours, slow_hours, count(*) AS hours,
       count(*) FILTER (target_position = 1) AS long_hours, count(*) FILTER (target_position = -1) AS short_hours,
       product(1 + strat_return) AS strategy_growth, product(1 + fwd_ret_1h) AS buy_hold_growth
FROM trend_books
WHERE strat_return IS NOT NULL
GROUP BY ALL
