-- uses: trades
WITH walked AS (
  SELECT *, sum(move) OVER w AS held,
         n > 1 AND (lag(security_name) OVER w <> security_name
                    OR lag(currency) OVER w IS DISTINCT FROM currency) AS changed,
         min(seq) OVER (PARTITION BY date, type, security_name, ticker, currency, quantity, price,
                                     fees, account) AS first_seq
  FROM trades WINDOW w AS (PARTITION BY ticker ORDER BY n))
SELECT * FROM (
  SELECT seq,
         unnest([if(type NOT IN ('Buy', 'Sell', 'Div'), 'unknown_type', NULL),
                 if(quantity + price + fees IS NULL, 'missing_number', NULL),
                 if(sign <> 0 AND quantity <= 0, 'nonpositive_quantity', NULL),
                 if(currency IN ('SGD', 'USD', 'HKD'), NULL, 'unrated_currency'),
                 if(date >= '2025-01-01', 'future_date', NULL),
                 if(seq > first_seq, 'repeated_row', NULL),
                 if(changed, 'changed_identity', NULL),
                 if(move < 0 AND held < 0, 'oversold', NULL)]) AS issue,
         ticker, date
  FROM walked)
WHERE issue IS NOT NULL
