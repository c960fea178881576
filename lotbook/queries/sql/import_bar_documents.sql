-- uses: stored_bars
SELECT bar_id, row_number() OVER (PARTITION BY symbol ORDER BY timestamp, bar_id) AS position,
       * EXCLUDE (bar_id, precedence)
FROM stored_bars
