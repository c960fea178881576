-- The days to value the book on.
SELECT DATE '2024-12-31' AS as_of
