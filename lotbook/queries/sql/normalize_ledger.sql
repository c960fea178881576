-- uses: typed_sheet
SELECT * EXCLUDE (reject_reason) FROM typed_sheet WHERE reject_reason IS NULL
