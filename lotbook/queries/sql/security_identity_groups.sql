WITH RECURSIVE names AS (SELECT DISTINCT ticker, security_name FROM ledger),
reach AS (
  SELECT ticker, ticker AS other FROM names
  UNION
  SELECT r.ticker, b.ticker
  FROM reach r JOIN names a ON a.ticker = r.other JOIN names b USING (security_name)),
members AS (SELECT ticker, min(other) AS group_ticker FROM reach GROUP BY ticker)
SELECT * FROM members JOIN (
  SELECT group_ticker, count(DISTINCT ticker) AS group_tickers,
         count(DISTINCT security_name) AS group_names,
         last(security_name ORDER BY date, seq) AS current_name
  FROM ledger JOIN members USING (ticker) GROUP BY group_ticker) USING (group_ticker)
