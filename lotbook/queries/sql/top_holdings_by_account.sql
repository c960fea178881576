-- uses: positions_by_account
SELECT account, (row_number() OVER w)::INT AS rank, ticker, currency, market_value_gc, weight,
       sum(weight) OVER w AS cum_weight,
       sum(weight * weight) OVER (PARTITION BY account) AS concentration
FROM (SELECT *, market_value_gc / sum(market_value_gc) OVER (PARTITION BY account) AS weight
      FROM positions_by_account WHERE market_value_gc > 0)
WINDOW w AS (PARTITION BY account ORDER BY market_value_gc DESC, ticker, currency)
QUALIFY rank <= 10
