--@uses cumulative
SELECT factor, count(*) AS n_dates, product(1 + ls_return) - 1 AS total_return,
  pow(product(1 + ls_return), 252.0 / count(*)) - 1 AS annual_return,
  stddev_samp(ls_return) * sqrt(252) AS annual_vol,
  avg(ls_return) / nullif(stddev_samp(ls_return), 0) * sqrt(252) AS sharpe,
  min(drawdown) AS max_drawdown
FROM cumulative GROUP BY factor
