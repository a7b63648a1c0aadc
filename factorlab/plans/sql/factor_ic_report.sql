--@uses daily_ic
SELECT n.factor, d.mean_ic, coalesce(d.n_dates, 0) AS n_dates
FROM (VALUES ('mom_diff'), ('mom_term'), ('avol'), ('vvol'), ('turnover'), ('ls_amount'), ('ls_change')) n(factor)
LEFT JOIN (SELECT factor, avg(ic) AS mean_ic, count(ic) AS n_dates FROM daily_ic GROUP BY factor) d USING (factor)
