-- uses: value_positions, lot_costs
WITH costs AS (
  SELECT method, security_name, ticker, currency,
         arg_max_null(cum_cost_qc, n) AS qc, arg_max_null(cum_cost_gc, n) AS gc
  FROM lot_costs WHERE date < '2025-01-01' GROUP BY ALL
  UNION ALL
  SELECT 'WEIGHTED_AVERAGE', security_name, ticker, currency, cum_cost_qc, cum_cost_gc
  FROM value_positions)
SELECT method, p.security_name, p.ticker, p.currency, quantity_signed,
       qc AS cum_cost_qc, gc AS cum_cost_gc, total_pnl_qc, total_pnl_gc,
       market_value_qc - qc AS unrealised_pnl_qc, market_value_gc - gc AS unrealised_pnl_gc,
       cashflow_qc + qc - income_qc AS realised_pnl_qc,
       cashflow_gc + gc - income_gc AS realised_pnl_gc
FROM costs c JOIN value_positions p
  ON p.security_name = c.security_name AND p.ticker = c.ticker
 AND p.currency IS NOT DISTINCT FROM c.currency
