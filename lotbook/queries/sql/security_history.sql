-- uses: responses
WITH seen AS (
  SELECT requested_id, fetched_at, sent_symbol, attributes
  FROM responses WHERE requested_range = '1d' AND sent_symbol IS NOT NULL
  QUALIFY payload_id = max(payload_id) OVER (PARTITION BY requested_id, fetched_at)),
changes AS (
  FROM seen QUALIFY (sent_symbol, attributes) IS DISTINCT FROM
    lag((sent_symbol, attributes)) OVER (PARTITION BY requested_id ORDER BY fetched_at))
SELECT requested_id, (row_number() OVER w)::INT AS version, sent_symbol AS sec_id, attributes.*,
       fetched_at AS valid_from, lead(fetched_at) OVER w AS valid_to,
       (valid_to IS NULL)::INT AS cur_ind
FROM changes WINDOW w AS (PARTITION BY requested_id ORDER BY fetched_at)
