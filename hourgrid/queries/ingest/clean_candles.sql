-- uses: stream_candle_upsert
SELECT * EXCLUDE (path, line_no) FROM stream_candle_upsert
