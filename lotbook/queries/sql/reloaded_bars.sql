-- The bars of the newest usable full history of each symbol to reload.
-- uses: fetched_bars, reload_ids
SELECT * EXCLUDE (requested_id, requested_range, fetched_at, payload_id)
FROM fetched_bars SEMI JOIN reload_ids USING (requested_id) WHERE requested_range = '30y'
QUALIFY rank() OVER (PARTITION BY symbol ORDER BY fetched_at DESC, payload_id DESC) = 1
