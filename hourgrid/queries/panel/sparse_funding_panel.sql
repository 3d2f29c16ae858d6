-- uses: research_panel
SELECT symbol, timestamp, close, is_active, paid AS funding_rate,
       lead(paid) OVER history AS next_funding_rate,
       min(timestamp) FILTER (paid IS NOT NULL) OVER (history ROWS BETWEEN 1 FOLLOWING AND UNBOUNDED FOLLOWING)
           AS next_payment_time
FROM research_panel
WINDOW history AS (PARTITION BY symbol ORDER BY timestamp)
