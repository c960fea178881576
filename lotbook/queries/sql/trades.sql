-- Book rows with their number n in the book, their rate, and null numbers as 0.
-- uses: book_rows, rates
SELECT l.*, row_number() OVER (PARTITION BY book ORDER BY date, seq) AS n,
       r.rate AS to_sgd, r.day AS rate_day,
       coalesce(quantity, 0)::DECIMAL(38, 6) AS shares,
       CASE type WHEN 'Buy' THEN 1 WHEN 'Sell' THEN -1 ELSE 0 END AS sign,
       if(shares > 0, sign * shares, 0) AS move,
       coalesce(price, 0) AS px, coalesce(fees, 0) AS fee, coalesce(quantity, 0) * px AS clean,
       CASE type WHEN 'Buy' THEN -clean - fee WHEN 'Sell' THEN clean - fee ELSE clean + fee END AS cash
FROM book_rows l ASOF LEFT JOIN rates r ON r.currency = l.currency AND r.day <= l.date::DATE
