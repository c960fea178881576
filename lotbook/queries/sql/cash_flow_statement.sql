-- uses: trades
SELECT *, sum(cashflow_qc) OVER (PARTITION BY account, currency ORDER BY month) AS balance_qc
FROM (SELECT account, currency, date_trunc('month', date)::DATE AS month,
             sum(if(type = 'Buy', clean + fee, 0)) AS investment_qc,
             sum(if(type = 'Sell', clean + fee, 0)) AS divestment_qc,
             sum(if(type = 'Div', clean + fee, 0)) AS income_qc,
             sum(fee) AS fees, sum(cash) AS cashflow_qc,
             if(count(to_sgd) = count(*), sum(cash * to_sgd), NULL) AS cashflow_gc
      FROM trades GROUP BY 1, 2, 3)
