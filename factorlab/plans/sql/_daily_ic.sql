--@uses factor_long
SELECT factor, trade_date,
  covar_samp(value, fwd_return) / nullif(stddev_samp(value) * stddev_samp(fwd_return), 0) AS ic,
  count(*) AS n_symbols
FROM factor_long
WHERE value IS NOT NULL AND fwd_return IS NOT NULL
GROUP BY factor, trade_date
HAVING count(*) >= 5
