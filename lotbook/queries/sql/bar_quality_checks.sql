-- uses: stored_bars
WITH marked AS (
  SELECT *, bar_id < max(bar_id) OVER (PARTITION BY symbol, currency, timestamp) AS superseded,
         if(close > 0 AND NOT superseded, close, NULL) AS live
  FROM stored_bars),
compared AS (
  SELECT *, lag(live IGNORE NULLS) OVER (PARTITION BY symbol, currency ORDER BY timestamp) AS earlier
  FROM marked)
SELECT * FROM (
  SELECT bar_id,
         unnest([if(open + high + low + close + volume IS NULL, 'null_value', NULL),
                 if(open <= 0 OR high <= 0 OR low <= 0 OR close <= 0, 'nonpositive_price', NULL),
                 if(volume < 0, 'negative_volume', NULL),
                 if(high < low OR open > high OR close > high OR open < low OR close < low,
                    'bad_range', NULL),
                 if(superseded, 'superseded', NULL),
                 if(live > 2 * earlier OR live < earlier / 2, 'jump', NULL)]) AS issue,
         symbol, timestamp
  FROM compared)
WHERE issue IS NOT NULL
