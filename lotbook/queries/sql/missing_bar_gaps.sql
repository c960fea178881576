-- uses: stored_bars
WITH present AS (
  SELECT DISTINCT symbol, exchange_name, timestamp::DATE AS day FROM stored_bars
  WHERE close IS NOT NULL AND symbol IS NOT NULL AND exchange_name IS NOT NULL)
SELECT symbol, s.exchange_name, min(c.day) AS first_missing, max(c.day) AS last_missing,
       count(*) AS missing_days
FROM (SELECT *, lead(day) OVER (PARTITION BY symbol, exchange_name ORDER BY day) AS next_day
      FROM present) s
JOIN (SELECT DISTINCT exchange_name, day FROM present) c
  ON c.exchange_name = s.exchange_name AND c.day > s.day AND c.day < s.next_day
GROUP BY symbol, s.exchange_name, s.day
