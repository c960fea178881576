-- uses: lot_costs
SELECT seq, ticker, cum_cost_qc, cum_cost_gc FROM lot_costs WHERE method = 'FIFO'
