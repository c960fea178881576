-- uses: rates
SELECT c.currency, arg_max(rate, day) AS to_sgd, max(day) AS rate_day
FROM (SELECT unnest(['USD', 'HKD']) AS currency) c
LEFT JOIN rates r ON r.currency = c.currency AND day < '2025-01-01'
GROUP BY c.currency
