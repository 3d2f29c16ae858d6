-- uses: funding_rank_positions
WITH weighted AS (
    SELECT *, strftime(timestamp, '%Y-%m') AS month, 1 / count(*) OVER (PARTITION BY timestamp) AS weight
    FROM funding_rank_positions
    WHERE net_ret IS NOT NULL
), sums AS (
    SELECT level, if(level LIKE 'symbol%', symbol, '*') AS symbol, if(level LIKE '%month', month, '*') AS month,
           count(*) AS row_count, count(*) FILTER (txn_cost > 0) AS trades,
           sum(weight * gross_ret) AS gross, sum(weight * txn_cost) AS fees,
           sum(weight * funding_cost) AS funding, sum(weight * net_ret) AS net
    FROM weighted, (VALUES ('symbol_month'), ('symbol'), ('month'), ('total')) AS levels(level)
    GROUP BY 1, 2, 3
)
SELECT level, symbol, month, row_count, trades,
       if(abs(gross) < 1e-12, 0, gross) AS gross_ret, if(abs(fees) < 1e-12, 0, fees) AS txn_cost,
       if(abs(funding) < 1e-12, 0, funding) AS funding_cost, if(abs(net) < 1e-12, 0, net) AS net_ret
FROM sums
