-- The fetched daily bar that wins each key.
-- uses: fetched_bars, feed_ids
SELECT * FROM fetched_bars SEMI JOIN feed_ids USING (requested_id) WHERE requested_range = '5d'
QUALIFY row_number() OVER (PARTITION BY symbol, timestamp, currency, exchange_name, instrument_type
                           ORDER BY fetched_at DESC, payload_id DESC, pos DESC) = 1
