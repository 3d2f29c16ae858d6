-- uses: column_summaries
SELECT replace(column_name, 'vwap:', '') AS notional, * EXCLUDE (column_name)
FROM column_summaries
WHERE starts_with(column_name, 'vwap:')
