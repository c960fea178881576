-- uses: stored_bars, merged_bars, daily_winners
WITH days AS (
  SELECT symbol, currency, exchange_name, instrument_type, timestamp, count(*) FILTER (side = 1) AS old,
         count(*) FILTER (side = 2) AS new, count(*) FILTER (side = 3) AS fetched
  FROM (SELECT 1 AS side, * FROM stored_bars
        UNION ALL BY NAME SELECT 2 AS side, * FROM merged_bars
        UNION ALL BY NAME SELECT 3 AS side, * FROM daily_winners)
  GROUP BY ALL)
SELECT symbol, currency, exchange_name, instrument_type,
       sum(old)::BIGINT AS bars_before, sum(new)::BIGINT AS bars_after,
       count(*) FILTER (fetched > 0 AND old = 0) AS days_inserted,
       count(*) FILTER (fetched > 0 AND old > 0) AS days_replaced
FROM days GROUP BY ALL
