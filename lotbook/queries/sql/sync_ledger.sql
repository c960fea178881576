-- uses: appended_rows
SELECT * FROM ledger
UNION ALL BY NAME
SELECT (SELECT coalesce(max(seq), 0) FROM ledger)
         + row_number() OVER (ORDER BY exported_at, row_id) AS seq,
       * EXCLUDE (row_id, exported_at)
FROM appended_rows
