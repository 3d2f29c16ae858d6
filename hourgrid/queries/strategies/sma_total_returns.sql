-- uses: sma_crossover_returns
SELECT symbol, row_count, timestamp AS as_of,
       if(abs(cum_strat_return - 1) < 1e-10, 0, cum_strat_return - 1) AS strategy_total,
       if(abs(cum_bh_return - 1) < 1e-10, 0, cum_bh_return - 1) AS buy_hold_total
FROM (SELECT symbol, count(*) AS row_count FROM sma_crossover_returns GROUP BY symbol)
LEFT JOIN (FROM sma_crossover_returns QUALIFY row_number() OVER (PARTITION BY symbol ORDER BY timestamp DESC) = 2)
    USING (symbol)
