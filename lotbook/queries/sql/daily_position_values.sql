-- uses: trades, daily_closes, rates
WITH days AS (
  SELECT ticker, currency,
         unnest(generate_series(min(date)::DATE, DATE '2024-12-31', INTERVAL 1 DAY))::DATE AS day
  FROM trades GROUP BY ticker, currency),
flows AS (
  SELECT d.*, coalesce(sum(sign * shares), 0) AS moved,
         if(count(seq) = count(to_sgd), coalesce(sum(cash * to_sgd), 0), NULL) AS cashflow_gc
  FROM days d LEFT JOIN trades t
    ON t.ticker = d.ticker AND t.currency IS NOT DISTINCT FROM d.currency AND t.date::DATE = d.day
  GROUP BY ALL),
summed AS (
  SELECT *, (sum(moved) OVER w)::DOUBLE AS quantity,
         if(bool_and(cashflow_gc IS NOT NULL) OVER w, sum(cashflow_gc) OVER w, NULL) AS cash_to_date
  FROM flows WINDOW w AS (PARTITION BY ticker, currency ORDER BY day))
SELECT s.ticker, s.currency, s.day, quantity, coalesce(close, 0) AS price,
       quantity * price AS market_value_qc, market_value_qc * rate AS market_value_gc, cashflow_gc,
       market_value_gc + cash_to_date AS total_pnl_gc
FROM summed s
ASOF LEFT JOIN daily_closes c ON c.symbol = s.ticker AND c.currency = s.currency AND c.day <= s.day
ASOF LEFT JOIN rates r ON r.currency = s.currency AND r.day <= s.day
