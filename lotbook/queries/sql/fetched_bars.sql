-- The bars of all usable responses, with their envelope.
-- uses: responses
SELECT requested_id, requested_range, fetched_at, payload_id, (i - 1)::INT AS pos, symbol,
       make_timestamp((times[i] + 28800) * 1000000)::DATE::TIMESTAMP AS timestamp,
       q.open[i] AS open, q.high[i] AS high, q.low[i] AS low, q.close[i] AS close,
       q.volume[i] AS volume, attributes.*
FROM (SELECT *, generate_subscripts(times, 1) AS i FROM responses WHERE reject_reason IS NULL)
