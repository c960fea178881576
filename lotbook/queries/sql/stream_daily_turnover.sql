-- uses: trades
SELECT date::DATE AS day, currency, type, count(*) AS trades, sum(clean) AS value_qc,
       sum(clean * to_sgd) AS value_gc, sum(fee * to_sgd) AS fees_gc
FROM trades GROUP BY ALL
