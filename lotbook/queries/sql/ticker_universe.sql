-- uses: feed_ids, responses, stored_bars
SELECT i.requested_id AS id,
       (SELECT count(*) FROM ledger WHERE ticker = i.requested_id) AS ledger_rows,
       (SELECT min(sec_ik) FROM securities WHERE sec_id = i.requested_id) AS sec_ik,
       (SELECT count(*) FROM stored_bars
        WHERE symbol = CASE i.requested_id WHEN 'SGD=X' THEN 'USD/SGD' WHEN 'HKDSGD=X' THEN 'HKD/SGD'
                            ELSE i.requested_id END) AS stored_bars,
       (SELECT max(fetched_at) FROM responses r
        WHERE r.requested_id = i.requested_id AND requested_range = '5d' AND reject_reason IS NULL)
         AS last_usable_fetch
FROM feed_ids i
