-- uses: open_positions, bars
SELECT * FROM (
  SELECT security_name, ticker, currency,
         unnest([if(symbol IS NULL, 'no_bars', NULL),
                 if(symbol IS NOT NULL AND latest_px_date IS NULL, 'currency_mismatch', NULL),
                 if(latest_px_date IS NOT NULL AND latest_px <= 0, 'no_close', NULL),
                 if(latest_px_date < '2024-12-24', 'stale_price', NULL),
                 if(to_sgd IS NULL, 'no_rate', NULL)]) AS problem,
         quantity_signed, cum_cost_qc, latest_px_date
  FROM open_positions
  LEFT JOIN (SELECT DISTINCT symbol FROM bars WHERE timestamp < '2025-01-01') ON symbol = ticker)
WHERE problem IS NOT NULL
