-- uses: daily_closes, rates
SELECT *, close / lag(close) OVER w - 1 AS return_qc,
       close_gc / nullif(lag(close_gc) OVER w, 0) - 1 AS return_gc,
       (day - lag(day) OVER w)::INT AS gap_days
FROM (SELECT c.*, close * rate AS close_gc
      FROM daily_closes c ASOF LEFT JOIN rates r ON r.currency = c.currency AND r.day <= c.day)
WINDOW w AS (PARTITION BY symbol, currency ORDER BY day)
