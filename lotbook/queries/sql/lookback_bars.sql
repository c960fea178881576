-- uses: stored_bars
WITH aged AS (
  SELECT *, row_number() OVER (PARTITION BY symbol ORDER BY timestamp DESC, bar_id DESC) AS age
  FROM stored_bars WHERE timestamp < '2025-01-01')
SELECT lookback, bar_id, symbol, timestamp, open, high, low, close, volume
FROM (SELECT *, unnest(['1d', '5d', '30y']) AS lookback FROM aged)
WHERE CASE lookback WHEN '1d' THEN age = 1 WHEN '5d' THEN age <= 5 ELSE timestamp > '1994-12-31' END
