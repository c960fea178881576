-- Each ticker twice: as stored, and after the sync.
-- uses: sync_ledger
SELECT *, 'old ' || ticker AS book FROM ledger
UNION ALL SELECT *, 'new ' || ticker FROM sync_ledger
