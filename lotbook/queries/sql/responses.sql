-- Each distinct response, parsed, with the reason why it cannot be loaded as bars.
WITH parsed AS (
  SELECT * EXCLUDE (body),
         CASE WHEN json_valid(body) THEN json_type(body) = 'OBJECT' ELSE false END AS is_json,
         CASE WHEN is_json THEN from_json(body -> '$.chart.result[0]', '{
           "meta": {"symbol": "VARCHAR", "currency": "VARCHAR", "instrumentType": "VARCHAR",
             "exchangeName": "VARCHAR", "firstTradeDate": "BIGINT", "gmtoffset": "INTEGER",
             "timezone": "VARCHAR", "exchangeTimezoneName": "VARCHAR", "currentTradingPeriod": "JSON"},
           "timestamp": ["BIGINT"],
           "indicators": {"quote": [{"open": ["DOUBLE"], "high": ["DOUBLE"], "low": ["DOUBLE"],
             "close": ["DOUBLE"], "volume": ["BIGINT"]}]}}') END AS r
  FROM (SELECT DISTINCT * FROM chart_payloads))
SELECT payload_id, requested_id, requested_range, fetched_at, r.meta.symbol AS sent_symbol,
       CASE sent_symbol WHEN 'SGD=X' THEN 'USD/SGD' WHEN 'HKDSGD=X' THEN 'HKD/SGD'
            ELSE sent_symbol END AS symbol,
       {currency: r.meta.currency, instrument_type: r.meta.instrumentType,
        exchange_name: r.meta.exchangeName, first_trade_date: r.meta.firstTradeDate,
        gmtoffset: r.meta.gmtoffset, timezone: r.meta.timezone,
        exchange_timezone_name: r.meta.exchangeTimezoneName} AS attributes,
       [strftime(make_timestamp((s::BIGINT + 28800) * 1000000), '%H%M')::INT
        FOR s IN json_extract_string(r.meta.currentTradingPeriod, ['$.regular.start',
          '$.regular.end', '$.pre.start', '$.pre.end', '$.post.start', '$.post.end'])] AS clocks,
       coalesce(sent_symbol IS NOT NULL AND list_count(clocks) = 6, false) AS has_sessions,
       r.timestamp AS times, q,
       CASE WHEN NOT is_json THEN 'bad_json'
            WHEN r IS NULL THEN 'no_result'
            WHEN sent_symbol IS NULL THEN 'no_symbol'
            WHEN coalesce(len(times), 0) = 0 OR list_count(times) < len(times) THEN 'no_timestamps'
            WHEN list_min([coalesce(n, 0) FOR n IN [len(q.open), len(q.high), len(q.low),
                           len(q.close), len(q.volume)]]) < len(times) THEN 'short_quotes'
       END AS reject_reason
FROM (SELECT *, r.indicators.quote[1] AS q FROM parsed)
