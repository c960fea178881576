-- uses: trades
WITH held AS (
  SELECT *, sum(move) OVER (PARTITION BY account, ticker, currency ORDER BY n) AS holding
  FROM trades WHERE move <> 0),
numbered AS (
  SELECT *, count(*) FILTER (holding - move = 0)
              OVER (PARTITION BY account, ticker, currency ORDER BY n) AS episode
  FROM held)
SELECT account, ticker, currency, episode, arg_min(date, n) AS opened_at,
       if(arg_max(holding, n) = 0, arg_max(date, n), NULL) AS closed_at, count(*) AS trades,
       max(abs(holding))::DOUBLE AS peak_quantity, sum(-sign * clean - fee) AS cashflow_qc
FROM numbered GROUP BY ALL
