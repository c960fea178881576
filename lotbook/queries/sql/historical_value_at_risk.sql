-- uses: positions_by_account, daily_returns
WITH returns AS (FROM daily_returns WHERE year(day) = 2024 AND return_gc IS NOT NULL),
scenarios AS (
  SELECT *, unnest((SELECT list(DISTINCT day) FROM returns)) AS day
  FROM positions_by_account WHERE market_value_gc <> 0),
profits AS (
  SELECT account, sum(market_value_gc) AS worth,
         sum(market_value_gc * coalesce(return_gc, 0)) AS profit
  FROM scenarios s LEFT JOIN returns r
    ON r.symbol = s.ticker AND r.currency = s.currency AND r.day = s.day
  GROUP BY account, s.day
  QUALIFY row_number() OVER (PARTITION BY account ORDER BY profit)
            <= ceil(count(*) OVER (PARTITION BY account) / 100))
SELECT account, max(worth) AS market_value_gc, -max(profit) AS var_99_gc,
       -avg(profit) AS shortfall_99_gc
FROM profits GROUP BY account
