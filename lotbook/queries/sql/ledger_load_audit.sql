-- uses: typed_sheet, appended_rows
SELECT s.exported_at, count(*) AS source_rows, count(reject_reason) AS rejected_rows,
       count(a.row_id) AS inserted_rows, source_rows - rejected_rows - inserted_rows AS skipped_rows,
       (SELECT count(*) FROM ledger)
         + (SELECT count(*) FROM appended_rows e WHERE e.exported_at < s.exported_at) AS stored_before
FROM typed_sheet s LEFT JOIN appended_rows a ON a.row_id = s.row_id GROUP BY s.exported_at
