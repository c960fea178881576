-- uses: appended_rows
SELECT row_number() OVER (ORDER BY exported_at, row_id) AS position, export_number,
       a.* EXCLUDE (row_id, exported_at)
FROM appended_rows a JOIN (
  SELECT exported_at, row_number() OVER (ORDER BY exported_at)::INT AS export_number
  FROM ledger_raw GROUP BY exported_at) USING (exported_at)
