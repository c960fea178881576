-- A price store that holds nothing but reloaded histories.
-- uses: reloaded_bars
SELECT * EXCLUDE (pos), pos AS bar_id, pos AS precedence FROM reloaded_bars
