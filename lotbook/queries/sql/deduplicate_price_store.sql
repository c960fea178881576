-- uses: stored_bars
SELECT * EXCLUDE (precedence) FROM stored_bars
QUALIFY bar_id
  = max(bar_id) OVER (PARTITION BY symbol, timestamp, currency, exchange_name, instrument_type)
