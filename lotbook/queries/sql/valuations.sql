-- Every position, valued from scratch on each valuation day.
-- uses: enriched, bars, rates, valuation_days
WITH summed AS (
  SELECT as_of, security_name, ticker, currency, sum(sign * shares)::DOUBLE AS quantity_signed,
         if(count(to_sgd) = count(*), 1, NULL) AS rated,
         sum(fee) AS fees, sum(fees_gc) * rated AS fees_gc,
         arg_max_null(cum_cost_qc, n) AS cum_cost_qc, arg_max_null(cum_cost_gc, n) AS cum_cost_gc,
         sum(cashflow_qc) AS cashflow_qc, sum(cashflow_gc) * rated AS cashflow_gc,
         sum(investment_qc) AS investment_qc, sum(investment_gc) * rated AS investment_gc,
         sum(divestment_qc) AS divestment_qc, sum(divestment_gc) * rated AS divestment_gc,
         sum(income_qc) AS income_qc, sum(income_gc) * rated AS income_gc
  FROM enriched JOIN valuation_days ON date::DATE <= as_of
  GROUP BY as_of, security_name, ticker, currency),
prices AS (
  SELECT * FROM bars
  QUALIFY precedence = max(precedence) OVER (PARTITION BY symbol, currency, timestamp))
SELECT s.* EXCLUDE (rated), p.timestamp AS latest_px_date, coalesce(p.close, 0) AS latest_px,
       r.rate AS to_sgd,
       quantity_signed * latest_px AS market_value_qc, market_value_qc * to_sgd AS market_value_gc,
       cashflow_qc + market_value_qc AS total_pnl_qc, cashflow_gc + market_value_gc AS total_pnl_gc,
       market_value_qc - cum_cost_qc AS unrealised_pnl_qc,
       market_value_gc - cum_cost_gc AS unrealised_pnl_gc,
       total_pnl_qc - unrealised_pnl_qc - income_qc AS realised_pnl_qc,
       total_pnl_gc - unrealised_pnl_gc - income_gc AS realised_pnl_gc
FROM summed s
ASOF LEFT JOIN prices p
  ON p.symbol = s.ticker AND p.currency = s.currency AND p.timestamp::DATE <= s.as_of
ASOF LEFT JOIN rates r ON r.currency = s.currency AND r.day <= s.as_of
