SELECT row_number() OVER (ORDER BY date, seq) AS position, * FROM ledger
