-- uses: long_short_books
SELECT symbol, timestamp, rank, position,
       if(abs(gross_ret) < 1e-15, 0, gross_ret) AS gross_ret, txn_cost,
       if(abs(funding_cost) < 1e-15, 0, funding_cost) AS funding_cost, if(abs(net_ret) < 1e-15, 0, net_ret) AS net_ret
FROM long_short_books
WHERE signal = 'next_funding_rate' AND tail_pct = 20 AND fee_bps = 4
