--@uses ls_returns
SELECT factor, avg(ls_return) / nullif(stddev_samp(ls_return), 0) * sqrt(252) AS sharpe, count(ls_return) AS n_dates
FROM ls_returns GROUP BY factor
