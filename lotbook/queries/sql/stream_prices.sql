-- uses: ingest_daily_prices
SELECT * FROM ingest_daily_prices
