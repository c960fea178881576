-- The worksheet rows that a sync appends.
-- uses: typed_sheet
SELECT * EXCLUDE (reject_reason)
FROM typed_sheet ANTI JOIN ledger USING (date, ticker, type, security_name)
WHERE reject_reason IS NULL
QUALIFY exported_at = min(exported_at) OVER (PARTITION BY date, ticker, type, security_name)
