-- The refreshed master, with the id that each row was requested under.
-- uses: responses, feed_ids, old_master
WITH newest AS (
  SELECT *, (SELECT min(sec_ik) FROM old_master WHERE sec_id = requested_id) AS known_key
  FROM responses SEMI JOIN feed_ids USING (requested_id) WHERE requested_range = '1d'
  QUALIFY row_number() OVER (PARTITION BY requested_id ORDER BY fetched_at DESC, payload_id DESC) = 1)
SELECT requested_id,
       coalesce(known_key, (SELECT coalesce(max(sec_ik), 0) FROM old_master)
                           + row_number() OVER (PARTITION BY known_key ORDER BY requested_id)) AS sec_ik,
       sent_symbol AS sec_id, attributes.*,
       clocks[1] // 100 * 101 AS reg_start_time_utc8, clocks[2] // 100 * 101 AS reg_end_time_utc8,
       clocks[3] // 100 * 101 AS pre_start_time_utc8, clocks[4] AS pre_end_time_utc8,
       clocks[5] AS post_start_time_utc8, clocks[6] AS post_end_time_utc8, 1 AS cur_ind, symbol
FROM newest WHERE has_sessions
