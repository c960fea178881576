-- The ids that an operator listed, or all of the master if there are none.
SELECT requested_id FROM refresh_requests WHERE requested_id IS NOT NULL
UNION
SELECT sec_id FROM securities WHERE (SELECT count(requested_id) FROM refresh_requests) = 0
