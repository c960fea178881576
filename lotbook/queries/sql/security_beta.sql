-- uses: daily_returns
SELECT symbol, currency, count(*) AS days, nullif(regr_slope(return_qc, market), 'NaN') AS beta,
       regr_intercept(return_qc, market) AS alpha,
       nullif(corr(return_qc, market), 'NaN') ** 2 AS r_squared
FROM (SELECT *, median(return_qc) OVER (PARTITION BY day) AS market
      FROM daily_returns WHERE return_qc IS NOT NULL AND symbol NOT IN ('USD/SGD', 'HKD/SGD')
      QUALIFY count(*) OVER (PARTITION BY day) >= 5)
GROUP BY ALL HAVING days >= 30
