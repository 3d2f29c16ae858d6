-- uses: build_hourly_panel, side_lines
WITH candidates AS (
    SELECT feed, symbol, value, if(feed = 'markPrice', date_trunc('hour', time) + INTERVAL 1 HOUR, time) AS known
    FROM side_lines
    WHERE time IS NOT NULL AND value IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY feed, symbol, known ORDER BY path DESC, line_no DESC) = 1
)
SELECT p.symbol, p.timestamp, f.value AS funding_rate, f.known AS funding_time, m.value AS mark_price,
       m.known AS mark_time, o.value AS open_interest, o.known AS open_interest_time
FROM build_hourly_panel AS p
ASOF LEFT JOIN (FROM candidates WHERE feed = 'fundingRate') AS f ON f.symbol = p.symbol AND f.known <= p.timestamp
ASOF LEFT JOIN (FROM candidates WHERE feed = 'markPrice') AS m ON m.symbol = p.symbol AND m.known <= p.timestamp
ASOF LEFT JOIN (FROM candidates WHERE feed = 'openInterest') AS o ON o.symbol = p.symbol AND o.known <= p.timestamp
