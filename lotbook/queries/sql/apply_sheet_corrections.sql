-- uses: typed_sheet, sync_ledger, reconcile_sheet_with_ledger
WITH sides AS (
  SELECT *, row_number() OVER (
           PARTITION BY side, date, ticker, type, security_name, currency, quantity, price, fees, account
           ORDER BY seq) AS copy
  FROM (SELECT 'ledger' AS side, * FROM sync_ledger
        UNION ALL BY NAME
        SELECT 'sheet' AS side, * FROM typed_sheet
        WHERE reject_reason IS NULL AND exported_at = (SELECT max(exported_at) FROM ledger_raw))),
judged AS (
  SELECT *, coalesce(status <> 'extra_in_ledger', false) AND 1 = count(*) OVER (
           PARTITION BY copy, date, ticker, type, security_name, currency, quantity, price, fees, account
         ) AS changes
  FROM sides LEFT JOIN reconcile_sheet_with_ledger USING (date, ticker, type, security_name))
SELECT CASE WHEN NOT changes THEN 'kept' WHEN side = 'sheet' THEN 'corrected'
            ELSE 'retired' END AS state,
       if(seq <= (SELECT max(seq) FROM ledger), seq, NULL) AS stored_seq,
       date, type, security_name, ticker, currency, quantity, price, fees, account
FROM judged WHERE side = 'ledger' OR changes
