-- uses: stored_bars
SELECT bar_id, symbol, currency, timestamp, open, high, low, close, volume
FROM stored_bars
WHERE year(timestamp) = 2024 AND symbol IN (
  SELECT CASE requested_id WHEN 'SGD=X' THEN 'USD/SGD' WHEN 'HKDSGD=X' THEN 'HKD/SGD'
              ELSE requested_id END
  FROM refresh_requests)
