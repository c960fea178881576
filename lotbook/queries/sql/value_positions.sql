-- uses: valuations
SELECT * EXCLUDE (as_of), as_of::VARCHAR AS valuation_date FROM valuations
