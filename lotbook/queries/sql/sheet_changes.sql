-- uses: typed_sheet
WITH exports AS (
  SELECT exported_at AS later, lag(exported_at) OVER (ORDER BY exported_at) AS earlier
  FROM (SELECT DISTINCT exported_at FROM ledger_raw))
SELECT later AS exported_at, date, type, security_name, ticker, currency, quantity, price, fees,
       account, sum(if(s.exported_at = later, 1, -1))::BIGINT AS row_change
FROM typed_sheet s JOIN exports ON s.exported_at IN (later, earlier)
WHERE reject_reason IS NULL AND earlier IS NOT NULL GROUP BY ALL HAVING row_change <> 0
