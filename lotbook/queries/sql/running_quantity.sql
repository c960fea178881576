-- uses: enriched
SELECT seq, ticker, cum_quantity, lagged_cum_quantity FROM enriched
