-- uses: value_positions
-- reads: book_rows from synced_book_rows
-- reads: bars from merged_bars
SELECT * FROM value_positions
