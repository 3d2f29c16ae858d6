-- uses: build_hourly_panel
WITH ranked AS (
    SELECT symbol, timestamp,
           (rank() OVER by_rate + count(*) OVER by_rate) / 2 / count(*) OVER (PARTITION BY timestamp) AS rank
    FROM build_hourly_panel
    WHERE is_active AND next_funding_rate IS NOT NULL
    WINDOW by_rate AS (PARTITION BY timestamp ORDER BY next_funding_rate)
), book AS (
    SELECT timestamp, ret_1h, funding_rate, CASE WHEN rank > 0.8 THEN -1 WHEN rank < 0.2 THEN 1 ELSE 0 END AS position,
           lag(position) OVER (PARTITION BY symbol ORDER BY timestamp) AS held
    FROM build_hourly_panel LEFT JOIN ranked USING (symbol, timestamp)
), hourly AS (
    SELECT timestamp, avg(held * ret_1h - 0.0004::DOUBLE * abs(position - held) - position * funding_rate) AS net_ret
    FROM book
    GROUP BY timestamp
)
SELECT *, CASE WHEN net_ret IS NOT NULL THEN sum(net_ret) OVER (ORDER BY timestamp) END AS equity FROM hourly
