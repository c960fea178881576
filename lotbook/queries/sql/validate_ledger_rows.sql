-- uses: typed_sheet
SELECT row_id, reject_reason, * EXCLUDE (row_id, exported_at, reject_reason)
FROM typed_sheet WHERE reject_reason IS NULL
UNION ALL BY NAME
SELECT row_id, reject_reason FROM typed_sheet WHERE reject_reason IS NOT NULL
