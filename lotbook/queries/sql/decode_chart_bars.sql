-- uses: fetched_bars
SELECT * EXCLUDE (requested_id, requested_range, fetched_at) FROM fetched_bars
