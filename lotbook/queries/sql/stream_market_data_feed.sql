-- uses: book_rows, new_master, merged_bars
-- reads: book_rows from synced_book_rows
SELECT symbol, count(seq) AS ledger_rows, count(sec_ik) AS master_rows, count(timestamp) AS bars,
       max(timestamp) AS last_bar, avg(close) AS mean_close
FROM (SELECT CASE ticker WHEN 'SGD=X' THEN 'USD/SGD' WHEN 'HKDSGD=X' THEN 'HKD/SGD'
                         ELSE ticker END AS symbol, seq FROM book_rows
      UNION ALL BY NAME SELECT symbol, sec_ik FROM new_master
      UNION ALL BY NAME SELECT symbol, timestamp, close FROM merged_bars)
GROUP BY symbol
