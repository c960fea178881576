-- uses: value_positions
SELECT security_name, ticker, currency, quantity_signed, fees, fees_gc,
       COLUMNS('(cum_cost|cashflow|investment|divestment|income)_')
FROM value_positions
