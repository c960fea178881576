-- uses: trades, latest_prices, rates
-- reads: bars from merged_bars
SELECT h.*, latest_px_date, coalesce(p.latest_px, 0) AS latest_px, to_sgd,
       quantity_signed * coalesce(p.latest_px, 0) AS market_value_qc,
       market_value_qc * to_sgd AS market_value_gc
FROM (SELECT ticker, currency, sum(sign * shares)::DOUBLE AS quantity_signed
      FROM trades WHERE date < '2025-01-01' GROUP BY ALL HAVING quantity_signed <> 0) h
LEFT JOIN latest_prices p ON p.symbol = h.ticker AND p.currency = h.currency
LEFT JOIN (SELECT currency, arg_max(rate, day) AS to_sgd FROM rates WHERE day < '2025-01-01'
           GROUP BY currency) r ON r.currency = h.currency
