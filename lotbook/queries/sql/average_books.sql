-- The weighted-average book after each row, one row at a time.
-- uses: trades
WITH RECURSIVE walk AS (
  SELECT DISTINCT book, 0::BIGINT AS n, false AS is_open, 0::DECIMAL(38, 6) AS held,
         0::DOUBLE AS p_qc, 0::DOUBLE AS f_qc, 0::DOUBLE AS p_gc, 0::DOUBLE AS f_gc
  FROM trades
  UNION ALL
  SELECT book, n, buys OR (is_open AND NOT closes), if(buys OR sells, held + move, held),
         p_qc * kept + if(buys, clean, 0), f_qc * if(closes, 0, 1) + if(buys, fee, 0),
         p_gc * kept + if(buys, clean * to_sgd, 0),
         f_gc * if(closes, 0, 1) + if(buys, fee * to_sgd, 0)
  FROM (SELECT w.* REPLACE (t.n AS n), move, clean, fee, to_sgd, move > 0 AS buys,
               move < 0 AND is_open AS sells, sells AND held + move = 0 AS closes,
               if(sells, (held + move)::DOUBLE / nullif(held, 0)::DOUBLE, 1) AS kept
        FROM walk w JOIN trades t ON t.book = w.book AND t.n = w.n + 1))
SELECT t.*, p_qc + f_qc AS cum_cost_qc, p_gc + f_gc AS cum_cost_gc
FROM trades t JOIN walk USING (book, n)
