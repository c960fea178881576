-- By brute force: what is left of every lot after every later row, under both methods.
-- uses: lot_trades
WITH followed AS (
  SELECT t.seq, lot.seq AS buy_seq, t.n, lot.move AS size,
         least(lot.move, lot.bought - t.sold) AS fifo,
         min(t.bought - t.sold) OVER (PARTITION BY lot.seq ORDER BY t.n)
           - (lot.bought - lot.sold - lot.move) AS lifo
  FROM lot_trades lot JOIN lot_trades t ON t.book = lot.book AND t.n >= lot.n
  WHERE lot.move > 0 AND t.covered)
SELECT *, lag(remaining, 1, size) OVER (PARTITION BY method, buy_seq ORDER BY n) - remaining AS drawn
FROM (SELECT seq, buy_seq, n, size, unnest(['FIFO', 'LIFO']) AS method,
             greatest(unnest([fifo, lifo]), 0) AS remaining
      FROM followed)
QUALIFY remaining > 0 OR drawn > 0
