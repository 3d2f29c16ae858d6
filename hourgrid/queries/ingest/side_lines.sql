-- Every row of the three other feed tables, cleaned in the same way.
SELECT feed, symbol, path, line_no, fetched_at,
       CASE WHEN millis >= 1577836800000 AND millis < 1893456000000 THEN epoch_ms(millis) END AS time,
       CASE WHEN isfinite(value) THEN value END AS value
FROM (
    SELECT 'fundingRate' AS feed, symbol, path, line_no, fetched_at, calc_time AS millis, last_funding_rate AS value
    FROM funding_rates
    UNION ALL
    SELECT 'markPrice', symbol, path, line_no, fetched_at, open_time, close
    FROM mark_klines
    UNION ALL
    SELECT 'openInterest', symbol, path, line_no, fetched_at,
           CASE WHEN strftime(parsed, '%Y-%m-%d %H:%M:%S') = create_time AND isfinite(parsed) THEN epoch_ms(parsed) END,
           sum_open_interest_value
    FROM (SELECT *, try_strptime(create_time, '%Y-%m-%d %H:%M:%S') AS parsed FROM oi_metrics)
)
