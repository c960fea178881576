-- uses: open_positions
WITH listed AS (
  SELECT p.currency, exchange_name, instrument_type, market_value_gc AS worth
  FROM open_positions p
  LEFT JOIN (FROM securities QUALIFY sec_ik = min(sec_ik) OVER (PARTITION BY sec_id)) s
    ON s.sec_id = p.ticker)
SELECT (3 - grouping(currency) - grouping(exchange_name) - grouping(instrument_type))::INT AS level,
       currency, exchange_name, instrument_type, count(*) AS positions,
       count(*) - count(worth) AS unrated, coalesce(sum(worth), 0) AS market_value_gc,
       market_value_gc / nullif((SELECT sum(worth) FROM listed), 0) AS weight
FROM listed GROUP BY ROLLUP (currency, exchange_name, instrument_type) HAVING count(*) > 0
