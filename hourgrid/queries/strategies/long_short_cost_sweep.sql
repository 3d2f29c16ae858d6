-- uses: long_short_books
SELECT signal, tail_pct, fee_bps, count(net_ret) AS hours, sum(net_ret) AS total_ret,
       CASE WHEN count(DISTINCT net_ret) > 1 THEN avg(net_ret) / stddev_samp(net_ret) * sqrt(8760) END AS sharpe,
       sum(traded)::BIGINT AS turnover
FROM (
    SELECT signal, tail_pct, fee_bps, timestamp, avg(net_ret) AS net_ret, sum(traded) AS traded
    FROM long_short_books
    GROUP BY ALL
)
GROUP BY ALL
