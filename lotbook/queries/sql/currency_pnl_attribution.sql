-- uses: value_positions
SELECT *, total_pnl_gc - security_effect_gc - unrealised_fx_effect_gc AS realised_fx_effect_gc
FROM (SELECT currency, count(*) AS positions, sum(total_pnl_gc) AS total_pnl_gc,
             sum(total_pnl_qc * to_sgd) AS security_effect_gc,
             sum(cum_cost_qc * to_sgd - cum_cost_gc) AS unrealised_fx_effect_gc
      FROM value_positions WHERE total_pnl_gc IS NOT NULL AND cum_cost_gc IS NOT NULL
      GROUP BY currency)
