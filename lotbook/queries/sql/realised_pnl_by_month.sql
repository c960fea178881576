-- uses: enriched
SELECT ticker, currency, date_trunc('month', date)::DATE AS month,
       count(*) FILTER (type = 'Sell') AS sells,
       if(count(qc) = count(*), sum(qc), NULL) AS realised_pnl_qc,
       if(count(gc) = count(*), sum(gc), NULL) AS realised_pnl_gc,
       sum(income_qc) AS income_qc, if(count(to_sgd) = count(*), sum(income_gc), NULL) AS income_gc
FROM (SELECT *, cashflow_qc - income_qc + cum_cost_qc - lag(cum_cost_qc, 1, 0) OVER w AS qc,
             cashflow_gc - income_gc + cum_cost_gc - lag(cum_cost_gc, 1, 0) OVER w AS gc
      FROM enriched WINDOW w AS (PARTITION BY ticker ORDER BY n))
GROUP BY 1, 2, 3
