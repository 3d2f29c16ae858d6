-- The long-short book under every setting of signal, tail and fee.
-- uses: build_hourly_panel
WITH signals AS (
    SELECT symbol, timestamp, ret_1h, funding_rate, signal,
           if(signal = 'funding_rate', funding_rate, next_funding_rate) AS value
    FROM build_hourly_panel, (VALUES ('next_funding_rate'), ('funding_rate')) AS names(signal)
), ranked AS (
    SELECT *, CASE WHEN value IS NOT NULL THEN (rank() OVER by_value + count(*) OVER by_value) / 2 END
              / (SELECT count(DISTINCT symbol) FROM build_hourly_panel) AS rank
    FROM signals
    WINDOW by_value AS (PARTITION BY signal, timestamp ORDER BY value NULLS LAST)
), placed AS (
    SELECT *, CASE WHEN rank > high THEN -1 WHEN rank < low THEN 1 ELSE 0 END AS position
    FROM ranked, (VALUES (10, 0.1, 0.9), (20, 0.2, 0.8), (30, 0.3, 0.7)) AS tails(tail_pct, low, high)
)
SELECT signal, tail_pct, fee_bps, symbol, timestamp, rank, position, abs(position - held) AS traded,
       held * ret_1h AS gross_ret, fee_bps / 10000 * traded AS txn_cost, position * funding_rate AS funding_cost,
       gross_ret - txn_cost - funding_cost AS net_ret
FROM (SELECT *, lag(position) OVER (PARTITION BY signal, tail_pct, symbol ORDER BY timestamp) AS held FROM placed),
     (VALUES (0), (4), (10)) AS fees(fee_bps)
