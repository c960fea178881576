-- uses: enriched
SELECT *, cashflow_qc + cum_cost_qc - income_qc AS realised_pnl_qc
FROM (SELECT ticker, count(*) AS ledger_rows, max(date) AS last_date,
             sum(sign * shares)::DOUBLE AS quantity_signed, sum(cashflow_qc) AS cashflow_qc,
             sum(income_qc) AS income_qc, arg_max_null(cum_cost_qc, n) AS cum_cost_qc
      FROM enriched GROUP BY ticker)
