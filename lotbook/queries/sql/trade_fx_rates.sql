-- uses: trades
SELECT seq, date::DATE AS day, currency, to_sgd, if(currency <> 'SGD', rate_day, NULL) AS rate_day
FROM trades
