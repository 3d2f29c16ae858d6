-- uses: research_panel
WITH priced AS (
    SELECT symbol, timestamp, close, quote_volume / nullif(volume, 0) AS vwap_1h,
           sum(quote_volume) FILTER (quote_volume > 0 AND volume > 0) OVER last_day
               / sum(volume) FILTER (quote_volume > 0 AND volume > 0) OVER last_day AS vwap_24h
    FROM research_panel
    WINDOW last_day AS (PARTITION BY symbol ORDER BY timestamp ROWS 23 PRECEDING)
)
SELECT symbol, timestamp, vwap_1h, if(abs(hourly) < 1e-12, 0, hourly) AS vwap_deviation,
       vwap_24h, if(abs(daily) < 1e-12, 0, daily) AS vwap_24h_deviation
FROM (SELECT *, close / nullif(vwap_1h, 0) - 1 AS hourly, close / vwap_24h - 1 AS daily FROM priced)
