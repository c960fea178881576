-- uses: appended_rows
SELECT exported_at, * EXCLUDE (exported_at) FROM appended_rows
