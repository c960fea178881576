-- uses: rates
SELECT c.date, c.price_currency, r.rate AS to_sgd
FROM (SELECT day::DATE AS date, unnest(['USD', 'HKD']) AS price_currency
      FROM (SELECT unnest(generate_series(min(date)::DATE, DATE '2024-12-31', INTERVAL 1 DAY)) AS day
            FROM ledger)) c
ASOF LEFT JOIN rates r ON r.currency = c.price_currency AND r.day <= c.date
