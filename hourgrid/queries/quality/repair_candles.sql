-- uses: clean_candles
SELECT symbol, timestamp, open,
       if(reason = 'bad_range', greatest(open, high, low, close), high) AS high,
       if(reason = 'bad_range', least(open, judged.high, low, close), low) AS low,
       close, volume,
       CASE WHEN reason IS NULL THEN 'kept' WHEN reason = 'bad_range' THEN 'repaired' ELSE 'quarantined' END AS action,
       reason
FROM (
    SELECT *, CASE WHEN open + high + low + close + volume IS NULL THEN 'missing_value'
                   WHEN open <= 0 OR high <= 0 OR low <= 0 OR close <= 0 THEN 'bad_price'
                   WHEN volume < 0 THEN 'negative_volume'
                   WHEN data_quality = 'ohlc_violation' THEN 'bad_range' END AS reason
    FROM clean_candles
) AS judged
