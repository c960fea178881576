-- uses: value_positions, daily_returns
WITH largest AS (
  SELECT ticker, currency FROM value_positions GROUP BY ALL HAVING sum(market_value_gc) > 0
  ORDER BY sum(market_value_gc) DESC, ticker, currency LIMIT 100),
returns AS (FROM daily_returns WHERE year(day) = 2024 AND return_gc IS NOT NULL)
SELECT a.ticker AS ticker_a, a.currency AS currency_a, b.ticker AS ticker_b,
       b.currency AS currency_b, count(y.day) AS common_days,
       if(common_days >= 30, nullif(corr(x.return_gc, y.return_gc), 'NaN'), NULL) AS correlation
FROM largest a JOIN largest b ON (a.ticker, a.currency) < (b.ticker, b.currency)
LEFT JOIN returns x ON x.symbol = a.ticker AND x.currency = a.currency
LEFT JOIN returns y ON y.symbol = b.ticker AND y.currency = b.currency AND y.day = x.day
GROUP BY 1, 2, 3, 4
