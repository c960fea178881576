-- The synced ledger with one book per ticker.
-- uses: sync_ledger
SELECT *, ticker AS book FROM sync_ledger
