-- uses: bars
WITH kept AS (
  FROM bars QUALIFY bar_id = max(bar_id) OVER (PARTITION BY symbol, currency, timestamp))
SELECT grain, symbol, currency, date_trunc(grain, timestamp)::DATE AS period_start,
       arg_min(open, timestamp) AS open, max(high) AS high, min(low) AS low,
       arg_max(close, timestamp) AS close, sum(volume)::BIGINT AS volume, count(*) AS days
FROM (SELECT *, unnest(['week', 'month']) AS grain FROM kept) GROUP BY 1, 2, 3, 4
