-- uses: positions_by_account, trades
SELECT p.account, p.ticker, p.currency, count(*) FILTER (year(d.date) = 2024) AS payments,
       sum(if(year(d.date) = 2024, clean + fee, 0)) AS income_qc,
       sum(if(year(d.date) = 2023, clean + fee, 0)) AS prior_income_qc,
       sum(if(year(d.date) = 2024, clean + fee, 0))
         / if(cum_cost_qc > 0, cum_cost_qc, NULL) AS yield_on_cost,
       sum(if(year(d.date) = 2024, clean + fee, 0))
         / if(market_value_qc > 0, market_value_qc, NULL) AS current_yield
FROM positions_by_account p LEFT JOIN (FROM trades WHERE type = 'Div') d
  ON d.ticker = p.ticker AND d.account IS NOT DISTINCT FROM p.account
 AND d.currency IS NOT DISTINCT FROM p.currency
WHERE quantity_signed > 0
GROUP BY p.account, p.ticker, p.currency, cum_cost_qc, market_value_qc
