-- The bars that a valuation reads.
-- uses: stored_bars
SELECT * FROM stored_bars
