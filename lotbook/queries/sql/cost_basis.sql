-- uses: lot_costs, cost_weighted_average
SELECT method, seq, ticker, cum_cost_qc, cum_cost_gc FROM lot_costs
UNION ALL SELECT 'WEIGHTED_AVERAGE', * FROM cost_weighted_average
