-- uses: read_universe, feed_lines, build_hourly_panel
WITH delivered AS (SELECT DISTINCT feed, symbol FROM feed_lines WHERE time IS NOT NULL)
SELECT symbol,
       symbol IN (SELECT symbol FROM delivered WHERE feed = 'klines') AS has_candles,
       symbol IN (SELECT symbol FROM delivered WHERE feed = 'fundingRate') AS has_funding,
       symbol IN (SELECT symbol FROM delivered WHERE feed = 'markPrice') AS has_mark_price,
       symbol IN (SELECT symbol FROM delivered WHERE feed = 'openInterest') AS has_open_interest,
       CASE WHEN symbol NOT IN (SELECT symbol FROM read_universe) THEN 'not_requested'
            WHEN symbol NOT IN (SELECT symbol FROM delivered WHERE feed = 'klines') THEN 'skipped'
            WHEN symbol NOT IN (SELECT symbol FROM build_hourly_panel WHERE open IS NOT NULL) THEN 'empty'
            WHEN symbol NOT IN (SELECT symbol FROM build_hourly_panel WHERE is_active) THEN 'never_active'
            ELSE 'built' END AS outcome
FROM (SELECT symbol FROM read_universe UNION SELECT symbol FROM feed_lines)
