-- Every month end from the first trade on.
SELECT last_day(unnest(generate_series(
  date_trunc('month', min(date)), TIMESTAMP '2024-12-01', INTERVAL 1 MONTH))) AS as_of
FROM ledger
