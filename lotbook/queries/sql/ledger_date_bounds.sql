SELECT min(date)::DATE AS first_day, DATE '2024-12-31' AS last_day FROM ledger
