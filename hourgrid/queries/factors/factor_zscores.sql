-- uses: research_panel
WITH clipped AS (
    SELECT symbol, timestamp,
           CASE WHEN momentum IS NOT NULL AND count(DISTINCT momentum) OVER peers > 1
                THEN greatest(-3, least(3, (momentum - avg(momentum) OVER peers) / stddev_samp(momentum) OVER peers))
           END AS m,
           CASE WHEN funding_rate IS NOT NULL AND count(DISTINCT funding_rate) OVER peers > 1
                THEN greatest(-3, least(3, (funding_rate - avg(funding_rate) OVER peers)
                                           / stddev_samp(funding_rate) OVER peers))
           END AS f
    FROM research_panel
    WHERE is_active
    WINDOW peers AS (PARTITION BY timestamp)
)
SELECT symbol, timestamp, if(abs(m) < 1e-9, 0, m) AS z_momentum, if(abs(f) < 1e-9, 0, f) AS z_funding,
       if(abs(z_momentum - z_funding) / 2 < 1e-9, 0, (z_momentum - z_funding) / 2) AS composite
FROM clipped
