-- uses: responses
SELECT payload_id, requested_id, reject_reason, sent_symbol AS symbol,
       if(reject_reason IS NULL, len(times), 0) AS bar_count
FROM responses
