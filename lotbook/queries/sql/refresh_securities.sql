-- uses: new_master
SELECT * EXCLUDE (requested_id, symbol) FROM new_master
