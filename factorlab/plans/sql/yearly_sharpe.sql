--@uses ls_returns
SELECT factor, CAST(year(trade_date) AS INTEGER) AS year,
  avg(ls_return) / nullif(stddev_samp(ls_return), 0) * sqrt(252) AS sharpe, count(*) AS n_dates
FROM ls_returns WHERE ls_return IS NOT NULL GROUP BY factor, year(trade_date)
