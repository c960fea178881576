-- Costed trades with all their amounts.
-- uses: average_books
SELECT *, lag(cum_quantity) OVER (PARTITION BY book ORDER BY n) AS lagged_cum_quantity
FROM (
  SELECT *, fee * to_sgd AS fees_gc, (sign * shares)::DOUBLE AS quantity_signed,
         (sum(sign * shares) OVER (PARTITION BY book ORDER BY n))::DOUBLE AS cum_quantity,
         clean AS clean_value_qc, clean * to_sgd AS clean_value_gc,
         clean + fee AS dirty_value_qc, clean_value_gc + fees_gc AS dirty_value_gc,
         if(type = 'Buy', dirty_value_qc, 0) AS investment_qc,
         if(type = 'Buy', dirty_value_gc, 0) AS investment_gc,
         if(type = 'Sell', dirty_value_qc, 0) AS divestment_qc,
         if(type = 'Sell', dirty_value_gc, 0) AS divestment_gc,
         if(type = 'Div', dirty_value_qc, 0) AS income_qc,
         if(type = 'Div', dirty_value_gc, 0) AS income_gc,
         cash AS cashflow_qc, cash * to_sgd AS cashflow_gc
  FROM average_books)
