--@uses factor_panel
WITH names AS (
  SELECT * FROM (VALUES ('mom_diff'), ('mom_term'), ('avol'), ('vvol'), ('turnover'), ('ls_amount'), ('ls_change')) t(f)
), long AS (
  SELECT symbol, trade_date, factor, value
  FROM (SELECT * FROM factor_panel UNPIVOT INCLUDE NULLS (value FOR factor IN (mom_diff, mom_term, avol, vvol, turnover, ls_amount, ls_change)))
), pairs AS (
  SELECT a.factor AS factor_a, b.factor AS factor_b, a.value AS x, b.value AS y
  FROM long a JOIN long b ON a.symbol = b.symbol AND a.trade_date = b.trade_date
  WHERE a.value IS NOT NULL AND b.value IS NOT NULL
)
SELECT factor_a, factor_b,
  CASE WHEN factor_a = factor_b THEN CASE WHEN count(*) >= 2 AND stddev_samp(x) > 0 THEN 1.0 END
       ELSE covar_samp(x, y) / nullif(stddev_samp(x) * stddev_samp(y), 0) END AS corr
FROM pairs GROUP BY factor_a, factor_b
