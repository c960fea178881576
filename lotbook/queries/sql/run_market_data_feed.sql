-- uses: new_master, merged_bars
SELECT coalesce(m.symbol, b.symbol) AS symbol, sec_ik, coalesce(n, 0) AS bars, last_bar, mean_close
FROM (SELECT symbol, min(sec_ik) AS sec_ik FROM new_master GROUP BY symbol) m
FULL JOIN (SELECT symbol, count(*) AS n, max(timestamp) AS last_bar, avg(close) AS mean_close
           FROM merged_bars GROUP BY symbol) b ON b.symbol = m.symbol
