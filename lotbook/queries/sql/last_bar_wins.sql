-- uses: daily_winners
SELECT * EXCLUDE (requested_id, requested_range) FROM daily_winners
