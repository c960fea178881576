-- uses: daily_position_values
WITH rated AS (
  SELECT * FROM daily_position_values
  QUALIFY bool_and(total_pnl_gc IS NOT NULL) OVER (PARTITION BY ticker, currency)),
days AS (
  SELECT day, sum(market_value_gc) AS market_value_gc, sum(cashflow_gc) AS cashflow_gc
  FROM rated GROUP BY day),
returns AS (
  SELECT *, lag(market_value_gc, 1, 0) OVER (ORDER BY day) AS opening,
         market_value_gc - opening + cashflow_gc AS pnl_gc,
         opening + greatest(-cashflow_gc, 0) AS capital,
         if(capital < 1, 0, pnl_gc / capital) AS day_return
  FROM days)
SELECT * EXCLUDE (opening, capital), product(1 + day_return) OVER (ORDER BY day) AS growth
FROM returns
