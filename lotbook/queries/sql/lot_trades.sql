-- Trades with the shares bought and sold so far, and whether the book is still sound.
-- uses: trades
SELECT *, min(bought - sold) OVER (PARTITION BY book ORDER BY n) >= 0 AS covered
FROM (SELECT *, sum(greatest(move, 0)) OVER w AS bought, sum(greatest(-move, 0)) OVER w AS sold,
             bool_and(move <= 0 OR to_sgd IS NOT NULL) OVER w AS rated
      FROM trades WINDOW w AS (PARTITION BY book ORDER BY n))
