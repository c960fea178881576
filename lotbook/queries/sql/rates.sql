-- The rates that a valuation reads.
-- uses: fx_quotes
SELECT * FROM fx_quotes
