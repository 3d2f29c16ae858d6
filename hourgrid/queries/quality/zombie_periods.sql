-- uses: clean_candles
WITH idle AS (
    SELECT symbol, timestamp,
           timestamp - INTERVAL 1 HOUR > lag(timestamp) OVER (PARTITION BY symbol ORDER BY timestamp) AS opens
    FROM clean_candles
    WHERE volume = 0
), runs AS (
    SELECT symbol, min(timestamp) AS run_start, max(timestamp) AS run_end, count(*) AS idle_hours
    FROM (SELECT *, count(*) FILTER (opens) OVER (PARTITION BY symbol ORDER BY timestamp) AS run FROM idle)
    GROUP BY symbol, run
    HAVING idle_hours >= 12
), trades AS (
    FROM clean_candles WHERE volume > 0
), placed AS (
    SELECT *,
           EXISTS (FROM trades WHERE trades.symbol = runs.symbol AND timestamp < run_start) AS follows_trade,
           EXISTS (FROM trades WHERE trades.symbol = runs.symbol AND timestamp > run_end) AS precedes_trade
    FROM runs
)
SELECT symbol, run_start, run_end, idle_hours,
       CASE WHEN follows_trade AND precedes_trade THEN 'halt' WHEN follows_trade THEN 'after_last_trade'
            WHEN precedes_trade THEN 'before_first_trade' ELSE 'never_traded' END AS kind
FROM placed
