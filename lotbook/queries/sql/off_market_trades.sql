-- uses: daily_closes
SELECT seq, ticker, price, day AS bar_day, close, price / close AS ratio
FROM ledger l
ASOF JOIN daily_closes c ON c.symbol = l.ticker AND c.currency = l.currency AND c.day <= l.date::DATE
WHERE type IN ('Buy', 'Sell') AND date::DATE - day <= 7 AND (price > 2 * close OR price < close / 2)
