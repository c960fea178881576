-- uses: value_positions
-- reads: book_rows from account_book_rows
SELECT security_name AS account, ticker, currency, quantity_signed,
       COLUMNS('cum_cost_|cashflow_|income_'), latest_px, to_sgd, COLUMNS('market_value_|_pnl_')
FROM value_positions
