-- uses: daily_closes
WITH peaks AS (
  SELECT *, max(close) OVER (PARTITION BY symbol, currency ORDER BY day) AS peak FROM daily_closes),
troughs AS (
  FROM peaks QUALIFY row_number() OVER (PARTITION BY symbol, currency ORDER BY close / peak, day) = 1)
SELECT symbol, currency, min(1 - t.close / peak) AS max_drawdown,
       min(c.day) FILTER (t.close < peak AND c.close = peak) AS peak_day,
       min(t.day) FILTER (t.close < peak) AS trough_day,
       min(c.day) FILTER (t.close < peak AND c.day > t.day AND c.close >= peak) AS recovery_day
FROM troughs t JOIN daily_closes c USING (symbol, currency) GROUP BY ALL
