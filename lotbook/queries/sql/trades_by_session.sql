-- uses: trading_sessions
WITH timed AS (
  SELECT *, hour(date) * 100 + minute(date) + 2400 AS clock
  FROM ledger LEFT JOIN trading_sessions ON requested_id = ticker WHERE type IN ('Buy', 'Sell'))
SELECT exchange_name, currency,
       CASE WHEN requested_id IS NULL THEN 'unknown'
            WHEN date::TIME = TIME '00:00:00' THEN 'untimed'
            WHEN (clock - reg_start) % 2400 < (reg_end + 2400 - reg_start) % 2400 THEN 'regular'
            WHEN (clock - pre_start) % 2400 < (pre_end + 2400 - pre_start) % 2400 THEN 'pre'
            WHEN (clock - post_start) % 2400 < (post_end + 2400 - post_start) % 2400 THEN 'post'
            ELSE 'closed' END AS session,
       count(*) AS trades, sum(coalesce(quantity * price, 0)) AS value_qc,
       sum(coalesce(fees, 0)) AS fees
FROM timed GROUP BY 1, 2, 3
