-- uses: typed_sheet
SELECT unnest(['csv', 'json']) AS file_format, * EXCLUDE (exported_at, reject_reason)
FROM (FROM typed_sheet WHERE reject_reason IS NULL
      QUALIFY exported_at = min(exported_at) OVER (PARTITION BY date, ticker, type, security_name))
