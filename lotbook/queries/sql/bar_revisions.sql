-- uses: fetched_bars
WITH seen AS (
  FROM fetched_bars WHERE requested_range = '5d'
  QUALIFY pos = max(pos) OVER (PARTITION BY payload_id, timestamp)),
compared AS (
  SELECT *, row_number() OVER w AS n, n > 1 AND close IS DISTINCT FROM lag(close) OVER w AS revised
  FROM seen
  WINDOW w AS (PARTITION BY symbol, timestamp, currency, exchange_name, instrument_type
               ORDER BY fetched_at, payload_id))
SELECT symbol, timestamp, currency, exchange_name, instrument_type, count(*) AS observations,
       count(*) FILTER (revised) AS revisions, arg_min_null(close, n) AS first_close,
       arg_max_null(close, n) AS last_close, max(fetched_at) FILTER (revised) AS last_revised_at
FROM compared GROUP BY ALL HAVING revisions > 0
