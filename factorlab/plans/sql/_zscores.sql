--@uses factor_long
SELECT symbol, trade_date, factor, value, fwd_return,
  CASE WHEN value IS NOT NULL THEN
    (value - avg(value) OVER (PARTITION BY factor, trade_date)) / nullif(stddev_samp(value) OVER (PARTITION BY factor, trade_date), 0)
  END AS z
FROM factor_long
