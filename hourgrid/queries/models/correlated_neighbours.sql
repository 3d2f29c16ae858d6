-- uses: return_correlations
SELECT symbol, (row_number() OVER (PARTITION BY symbol ORDER BY correlation DESC, neighbour))::INT AS place,
       neighbour, correlation, common_hours
FROM return_correlations
QUALIFY place <= 5
