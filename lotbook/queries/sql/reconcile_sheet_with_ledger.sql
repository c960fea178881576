-- uses: typed_sheet, sync_ledger
WITH sides AS (
  SELECT side, date, ticker, type, security_name, count(*) AS n,
         list_sort(list((currency, quantity, price, fees, account))) AS details,
         sum(coalesce(quantity * price, 0) + coalesce(fees, 0)) AS worth
  FROM (SELECT 'ledger' AS side, * FROM sync_ledger
        UNION ALL BY NAME
        SELECT 'sheet' AS side, * FROM typed_sheet
        WHERE reject_reason IS NULL AND exported_at = (SELECT max(exported_at) FROM ledger_raw))
  GROUP BY ALL)
SELECT date, ticker, type, security_name,
       CASE WHEN s.n = l.n THEN 'edited' WHEN s.n > l.n THEN 'missing_in_ledger'
            ELSE 'extra_in_ledger' END AS status,
       s.n AS sheet_rows, l.n AS ledger_rows, s.worth AS sheet_value, l.worth AS ledger_value
FROM sides s JOIN sides l USING (date, ticker, type, security_name)
WHERE s.side = 'sheet' AND l.side = 'ledger' AND s.details IS DISTINCT FROM l.details
