-- uses: candle_lines
SELECT max(time)::DATE AS end_date FROM candle_lines
