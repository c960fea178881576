-- uses: enriched, appended_rows
-- reads: book_rows from old_and_new_book_rows
SELECT o.seq, o.ticker, o.date,
       o.cum_quantity AS old_cum_quantity, n.cum_quantity AS new_cum_quantity,
       o.cum_cost_qc AS old_cum_cost_qc, n.cum_cost_qc AS new_cum_cost_qc
FROM enriched o JOIN enriched n ON n.seq = o.seq
WHERE o.book LIKE 'old %' AND n.book LIKE 'new %'
  AND EXISTS (FROM appended_rows a WHERE a.ticker = o.ticker AND a.date < o.date)
