-- uses: trades
SELECT seq, account, ticker, date, coalesce(quantity, 0) AS booked_quantity,
       held::DOUBLE AS held_quantity, (shares - held)::DOUBLE * px AS excess_income_qc
FROM (SELECT *, sum(sign * shares) OVER (PARTITION BY account, ticker ORDER BY n) AS held FROM trades)
WHERE type = 'Div' AND shares <> held
