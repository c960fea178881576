-- The ids that the feed fetches.
-- uses: book_rows
SELECT ticker AS requested_id FROM book_rows UNION SELECT unnest(['SGD=X', 'HKDSGD=X'])
