-- uses: enriched
SELECT seq, date, type, security_name, ticker, currency, quantity, price, fees, to_sgd, sign,
       fees_gc, quantity_signed, cum_quantity, lagged_cum_quantity, cum_cost_qc, cum_cost_gc,
       clean_value_qc, clean_value_gc, dirty_value_qc, dirty_value_gc, investment_qc, investment_gc,
       divestment_qc, divestment_gc, income_qc, income_gc, cashflow_qc, cashflow_gc
FROM enriched
