-- uses: bars
SELECT symbol, currency, timestamp AS latest_px_date, close AS latest_px
FROM bars WHERE timestamp < '2025-01-01'
QUALIFY row_number() OVER (PARTITION BY symbol, currency ORDER BY timestamp DESC, precedence DESC) = 1
