-- uses: responses
SELECT requested_id, attributes.exchange_name, clocks[1] AS reg_start, clocks[2] AS reg_end,
       clocks[3] AS pre_start, clocks[4] AS pre_end, clocks[5] AS post_start, clocks[6] AS post_end,
       reg_end < reg_start AS crosses_midnight
FROM responses WHERE requested_range = '1d' AND has_sessions
QUALIFY row_number() OVER (PARTITION BY requested_id ORDER BY fetched_at DESC, payload_id DESC) = 1
