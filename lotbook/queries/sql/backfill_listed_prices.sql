-- uses: backfill_prices, responses, reload_ids, stored_bars
-- reads: reload_ids from listed_ids
WITH outcomes AS (
  SELECT requested_id, count(payload_id) AS answers,
         last(symbol ORDER BY fetched_at, payload_id) FILTER (reject_reason IS NULL) AS symbol
  FROM reload_ids LEFT JOIN (FROM responses WHERE requested_range = '30y') USING (requested_id)
  GROUP BY requested_id)
SELECT requested_id,
       CASE WHEN o.symbol IS NOT NULL THEN 'replaced' WHEN answers > 0 THEN 'rejected'
            ELSE 'no_response' END AS status,
       o.symbol,
       if(o.symbol IS NULL, NULL, (SELECT count(*) FROM stored_bars b WHERE b.symbol = o.symbol))
         AS bars_before,
       a.* EXCLUDE (symbol)
FROM outcomes o LEFT JOIN (
  SELECT symbol, count(*) AS bars_after, min(timestamp) AS first_bar, max(timestamp) AS last_bar
  FROM backfill_prices GROUP BY symbol) a ON a.symbol = o.symbol
