-- uses: build_hourly_panel, return_correlations
WITH RECURSIVE edges AS (
    SELECT symbol, neighbour FROM return_correlations WHERE correlation >= 0.7
), reachable AS (
    SELECT DISTINCT symbol, symbol AS member FROM build_hourly_panel WHERE is_active AND ret_1h IS NOT NULL
    UNION
    SELECT reachable.symbol, neighbour FROM reachable JOIN edges ON edges.symbol = member
)
SELECT symbol, min(member) AS cluster, count(*) AS cluster_size,
       (SELECT count(*) FROM edges WHERE edges.symbol = reachable.symbol) AS links
FROM reachable
GROUP BY symbol
