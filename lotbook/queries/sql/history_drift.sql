-- uses: reloaded_bars, stored_bars
-- reads: reload_ids from answered_ids
WITH fresh AS (
  SELECT symbol, timestamp, arg_max_null(close, pos) AS close FROM reloaded_bars GROUP BY ALL),
kept AS (
  SELECT symbol, timestamp, arg_max_null(close, bar_id) AS close
  FROM stored_bars SEMI JOIN fresh USING (symbol) GROUP BY ALL)
SELECT coalesce(f.symbol, k.symbol) AS symbol, count(*) FILTER (f.symbol = k.symbol) AS days_both,
       count(*) FILTER (k.symbol IS NULL) AS days_only_fresh,
       count(*) FILTER (f.symbol IS NULL) AS days_only_stored,
       count(*) FILTER (f.symbol = k.symbol AND f.close IS DISTINCT FROM k.close) AS days_different,
       min(k.close / f.close) FILTER (k.close > 0 AND f.close > 0) AS min_ratio,
       max(k.close / f.close) FILTER (k.close > 0 AND f.close > 0) AS max_ratio
FROM fresh f FULL JOIN kept k ON k.symbol = f.symbol AND k.timestamp = f.timestamp GROUP BY 1
