-- uses: value_positions
-- reads: rates from usd_rates
SELECT security_name, ticker, currency, quantity_signed, to_sgd AS to_usd,
       COLUMNS('(cum_cost|cashflow|income|market_value|_pnl)_gc')
FROM value_positions
