-- The cost of the open lots after each row, under both methods.
-- uses: lot_trades, lot_remainders
WITH sums AS (
  SELECT r.method, r.seq, fsum(remaining::DOUBLE * px + fee) AS qc,
         fsum((remaining::DOUBLE * px + fee) * to_sgd) AS gc
  FROM lot_remainders r JOIN lot_trades lot ON lot.seq = r.buy_seq
  WHERE remaining > 0 GROUP BY ALL)
SELECT t.*, if(covered, coalesce(qc, 0), NULL) AS cum_cost_qc,
       if(covered AND rated, coalesce(gc, 0), NULL) AS cum_cost_gc
FROM (SELECT *, unnest(['FIFO', 'LIFO']) AS method FROM lot_trades) t
LEFT JOIN sums USING (method, seq)
