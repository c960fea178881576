-- Each currency's rate from a day on.
-- uses: bars
SELECT split_part(symbol, '/', 1) AS currency, timestamp::DATE AS day,
       arg_max(close, precedence) AS rate
FROM bars WHERE symbol IN ('USD/SGD', 'HKD/SGD') AND close IS NOT NULL
GROUP BY 1, 2
UNION ALL SELECT 'SGD', DATE '0001-01-01', 1
