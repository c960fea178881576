-- One positive close per series and day.
-- uses: bars
SELECT symbol, currency, timestamp::DATE AS day, arg_max(close, precedence) AS close
FROM bars WHERE close > 0 AND symbol IS NOT NULL AND currency IS NOT NULL GROUP BY ALL
