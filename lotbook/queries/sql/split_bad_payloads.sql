-- uses: responses, feed_ids
SELECT payload_id, requested_id, requested_range, fetched_at, reject_reason
FROM responses SEMI JOIN feed_ids USING (requested_id)
WHERE requested_range = '5d' AND reject_reason IS NOT NULL
