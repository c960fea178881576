-- uses: enriched
SELECT seq, fees_gc, COLUMNS('(clean|dirty)_value_'), COLUMNS('cashflow_'),
       COLUMNS('(investment|divestment|income)_')
FROM enriched
