--@uses panel_industry
WITH long AS (
  SELECT trade_date, industry, factor, value - avg(value) OVER (PARTITION BY trade_date, industry, factor) AS value, fwd_return
  FROM (SELECT * FROM panel_industry WHERE industry IS NOT NULL)
       UNPIVOT (value FOR factor IN (mom_diff, mom_term, avol, vvol, turnover, ls_amount, ls_change))
), daily AS (
  SELECT factor, trade_date,
    covar_samp(value, fwd_return) / nullif(stddev_samp(value) * stddev_samp(fwd_return), 0) AS ic
  FROM long WHERE fwd_return IS NOT NULL GROUP BY factor, trade_date HAVING count(*) >= 5
)
SELECT n.factor, d.mean_ic, coalesce(d.n_dates, 0) AS n_dates
FROM (VALUES ('mom_diff'), ('mom_term'), ('avol'), ('vvol'), ('turnover'), ('ls_amount'), ('ls_change')) n(factor)
LEFT JOIN (SELECT factor, avg(ic) AS mean_ic, count(ic) AS n_dates FROM daily GROUP BY factor) d USING (factor)
