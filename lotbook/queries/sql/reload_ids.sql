-- The ids of a full reload.
SELECT DISTINCT sec_id AS requested_id FROM securities
