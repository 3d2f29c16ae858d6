-- uses: funding_long_short_returns, realistic_long_short_returns, sma_crossover_returns
WITH series AS (
    SELECT 'funding_long_short' AS strategy, timestamp, net_ret AS ret FROM funding_long_short_returns
    UNION ALL SELECT 'realistic_long_short', timestamp, net_ret FROM realistic_long_short_returns
    UNION ALL SELECT 'sma_crossover', timestamp, avg(strat_return) FROM sma_crossover_returns GROUP BY timestamp
), falls AS (
    SELECT *, greatest(0, max(equity) OVER (PARTITION BY strategy ORDER BY timestamp)) - equity AS fall
    FROM (
        SELECT *, sum(ret) OVER (PARTITION BY strategy ORDER BY timestamp) AS equity FROM series WHERE ret IS NOT NULL
    )
)
SELECT strategy, count(ret) AS hours, avg(ret) AS mean_ret, stddev_samp(ret) AS std_ret, sum(ret) AS total_ret,
       mean_ret / nullif(std_ret, 0) * sqrt(8760) AS sharpe, max(fall) AS max_drawdown
FROM (VALUES ('funding_long_short'), ('realistic_long_short'), ('sma_crossover')) AS strategies(strategy)
LEFT JOIN falls USING (strategy)
GROUP BY strategy
