-- uses: new_master
SELECT requested_id, sec_ik FROM new_master
