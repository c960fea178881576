-- Worksheet rows with typed values, or a reason.
WITH parsed AS (
  SELECT row_id, exported_at, [date, type, security_name, ticker] AS key_cells,
         [quantity, price, fees] AS number_cells,
         if(regexp_full_match(date, ' *\d\d?/\d\d?/\d{4} \d\d?:\d\d?:\d\d? *'),
            try_strptime(trim(date, ' '), '%m/%d/%Y %H:%M:%S'), NULL) AS date,
         if(trim(COLUMNS('^(type|security_name|ticker|currency)$'), ' ') <> '',
            COLUMNS('^(type|security_name|ticker|currency)$'), NULL) AS '\1',
         try_cast(COLUMNS('^(quantity|price|fees)$') AS DOUBLE) AS '\1',
         if(trim(account, ' ') <> '', account, NULL) AS account
  FROM ledger_raw)
SELECT * EXCLUDE (key_cells, number_cells),
       CASE WHEN list_bool_or([coalesce(trim(c, ' '), '') = '' FOR c IN key_cells]) THEN 'missing_key'
            WHEN date IS NULL THEN 'bad_date'
            WHEN list_bool_or([
                   trim(c, ' ') <> '' AND NOT (
                     regexp_full_match(c, ' *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *')
                     AND coalesce(isfinite(try_cast(c AS DOUBLE)), false))
                   FOR c IN number_cells]) THEN 'bad_number'
       END AS reject_reason
FROM parsed
