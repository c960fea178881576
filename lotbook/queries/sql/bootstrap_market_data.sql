-- uses: run_market_data_feed
-- reads: old_master from no_master
-- reads: reload_ids from new_master_ids
-- reads: stored_bars from first_loaded_bars
SELECT * FROM run_market_data_feed
