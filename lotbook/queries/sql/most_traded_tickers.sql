SELECT date_trunc('quarter', date)::DATE AS quarter, ticker, count(*) AS trades,
       (sum(count(*)) OVER (PARTITION BY quarter))::BIGINT AS quarter_trades
FROM ledger WHERE type IN ('Buy', 'Sell') GROUP BY 1, 2 QUALIFY trades * 100 >= quarter_trades
