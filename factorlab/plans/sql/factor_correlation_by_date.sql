--@uses factor_panel
WITH long AS (
  SELECT symbol, trade_date, factor, value
  FROM (UNPIVOT factor_panel ON mom_diff, mom_term, avol, vvol, turnover, ls_amount, ls_change
        INTO NAME factor VALUE value)
), daily AS (
  SELECT a.factor AS factor_a, b.factor AS factor_b, a.trade_date,
    CASE WHEN count(*) >= 5 AND stddev_samp(a.value) > 0 AND stddev_samp(b.value) > 0 THEN
      CASE WHEN a.factor = b.factor THEN 1.0
           ELSE covar_samp(a.value, b.value) / (stddev_samp(a.value) * stddev_samp(b.value)) END
    END AS c
  FROM long a JOIN long b ON a.symbol = b.symbol AND a.trade_date = b.trade_date
  GROUP BY a.factor, b.factor, a.trade_date
), names AS (
  SELECT a.f AS factor_a, b.f AS factor_b
  FROM (VALUES ('mom_diff'), ('mom_term'), ('avol'), ('vvol'), ('turnover'), ('ls_amount'), ('ls_change')) a(f)
  CROSS JOIN (VALUES ('mom_diff'), ('mom_term'), ('avol'), ('vvol'), ('turnover'), ('ls_amount'), ('ls_change')) b(f)
)
SELECT n.factor_a, n.factor_b, avg(d.c) AS corr, count(d.c) AS n_dates
FROM names n LEFT JOIN daily d USING (factor_a, factor_b)
GROUP BY n.factor_a, n.factor_b
