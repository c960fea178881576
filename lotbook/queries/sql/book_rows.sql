-- The ledger with one cost history, or book, per ticker.
SELECT *, ticker AS book FROM ledger
