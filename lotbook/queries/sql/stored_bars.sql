-- The stored bars, flat. Of several bars of one day, the greatest precedence counts.
SELECT bar_id, metadata.symbol AS symbol, timestamp, open, high, low, close, volume,
       metadata.currency AS currency, metadata.instrumentType AS instrument_type,
       metadata.exchangeName AS exchange_name, metadata.firstTradeDate AS first_trade_date,
       metadata.gmtoffset AS gmtoffset, metadata.timezone AS timezone,
       metadata.exchangeTimezoneName AS exchange_timezone_name, bar_id AS precedence
FROM eod_prices
