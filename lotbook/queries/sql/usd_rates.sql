-- Cross rates into USD, from each day on which any rate changes.
-- uses: fx_quotes
SELECT c.currency, c.day, if(c.currency = 'USD', 1, own.rate / nullif(usd.rate, 0)) AS rate
FROM (SELECT DISTINCT unnest(['USD', 'HKD', 'SGD']) AS currency, day FROM fx_quotes) c
ASOF LEFT JOIN fx_quotes own ON own.currency = c.currency AND own.day <= c.day
ASOF LEFT JOIN (FROM fx_quotes WHERE currency = 'USD') usd ON usd.day <= c.day
