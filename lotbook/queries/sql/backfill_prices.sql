-- uses: stored_bars, reloaded_bars
SELECT * EXCLUDE (bar_id, precedence) FROM stored_bars ANTI JOIN reloaded_bars USING (symbol)
UNION ALL BY NAME SELECT * EXCLUDE (pos) FROM reloaded_bars
