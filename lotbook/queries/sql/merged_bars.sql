-- The price store after the daily upsert.
-- uses: stored_bars, daily_winners
SELECT * EXCLUDE (requested_id, requested_range, fetched_at, payload_id, pos, bar_id)
         REPLACE (row_number() OVER (ORDER BY fetched_at NULLS FIRST, payload_id, pos, bar_id)
                  AS precedence)
FROM (SELECT * FROM stored_bars UNION ALL BY NAME SELECT * FROM daily_winners)
QUALIFY payload_id IS NOT DISTINCT FROM
  max(payload_id) OVER (PARTITION BY symbol, timestamp, currency, exchange_name, instrument_type)
