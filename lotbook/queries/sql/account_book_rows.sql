-- The ledger with one book per account and ticker. The account stands in for the name.
SELECT * REPLACE (account AS security_name), dense_rank() OVER (ORDER BY account, ticker) AS book
FROM ledger
