-- The ids of a full reload of the refreshed master.
-- uses: new_master
SELECT DISTINCT sec_id AS requested_id FROM new_master
