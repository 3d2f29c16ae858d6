-- uses: research_panel
WITH ranked AS (
    SELECT symbol, timestamp,
           (rank() OVER by_rate + count(*) OVER by_rate) / 2 / count(*) OVER (PARTITION BY timestamp) AS rank
    FROM research_panel
    WHERE is_active AND funding_rate IS NOT NULL
    WINDOW by_rate AS (PARTITION BY timestamp ORDER BY funding_rate)
), book AS (
    SELECT timestamp, ret_1h, paid, CASE WHEN rank > 0.8 THEN -1 WHEN rank < 0.2 THEN 1 ELSE 0 END AS position,
           lag(position, 1, 0) OVER (PARTITION BY symbol ORDER BY timestamp) AS held
    FROM research_panel LEFT JOIN ranked USING (symbol, timestamp)
), hourly AS (
    SELECT timestamp, count(*) FILTER (position = 1) AS longs, count(*) FILTER (position = -1) AS shorts,
           coalesce(avg(held * coalesce(ret_1h, 0) - held * coalesce(paid, 0) - 0.0004::DOUBLE * abs(position - held))
                    FILTER (position <> 0 OR held <> 0), 0) AS net_ret
    FROM book
    GROUP BY timestamp
)
SELECT *, sum(net_ret) OVER (ORDER BY timestamp) AS equity FROM hourly
