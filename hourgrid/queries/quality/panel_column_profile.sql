-- uses: column_summaries
SELECT * FROM column_summaries WHERE NOT starts_with(column_name, 'vwap:')
