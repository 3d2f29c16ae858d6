-- uses: funding_rank_positions
SELECT *, CASE WHEN net_ret IS NOT NULL THEN sum(net_ret) OVER (ORDER BY timestamp) END AS equity
FROM (SELECT timestamp, avg(net_ret) AS net_ret FROM funding_rank_positions GROUP BY timestamp)
