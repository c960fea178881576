-- uses: daily_returns
SELECT symbol, currency, day, close,
       if(count(close) OVER recent = 20, avg(close) OVER recent, NULL) AS mean_close_20,
       if(count(return_qc) OVER recent = 20, stddev_samp(return_qc) OVER recent * sqrt(252), NULL)
         AS volatility_20,
       max(close) OVER past_year AS high_52w, min(close) OVER past_year AS low_52w
FROM daily_returns
WINDOW recent AS (PARTITION BY symbol, currency ORDER BY day ROWS 19 PRECEDING),
       past_year AS (PARTITION BY symbol, currency ORDER BY day RANGE INTERVAL 363 DAYS PRECEDING)
