-- uses: appended_rows
SELECT * EXCLUDE (exported_at) FROM appended_rows
