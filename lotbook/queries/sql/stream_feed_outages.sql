-- uses: responses
WITH attempts AS (
  SELECT requested_id, fetched_at, bool_or(reject_reason IS NULL) AS succeeded
  FROM responses WHERE requested_range = '5d' GROUP BY ALL)
SELECT f.requested_id, min(f.fetched_at) AS first_failed_at, max(f.fetched_at) AS last_failed_at,
       count(*) AS failures, s.fetched_at AS recovered_at
FROM (FROM attempts WHERE NOT succeeded) f
ASOF LEFT JOIN (FROM attempts WHERE succeeded) s
  ON s.requested_id = f.requested_id AND f.fetched_at < s.fetched_at
GROUP BY f.requested_id, s.fetched_at HAVING failures >= 2
