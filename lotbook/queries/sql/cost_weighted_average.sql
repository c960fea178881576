-- uses: average_books
SELECT seq, ticker, cum_cost_qc, cum_cost_gc FROM average_books
