-- uses: valuations
-- reads: valuation_days from month_ends
SELECT as_of AS month_end, security_name, ticker, currency, quantity_signed, cum_cost_qc,
       cum_cost_gc, latest_px, to_sgd, COLUMNS('market_value_|_pnl_')
FROM valuations
