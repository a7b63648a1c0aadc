--@uses factor_long
WITH kept AS (
  SELECT * FROM factor_long l
  WHERE value IS NOT NULL AND fwd_return IS NOT NULL
    AND EXISTS (SELECT 1 FROM universe_members m
                WHERE m.symbol = l.symbol AND m.list_name = 'sector_core' AND m.added_on <= l.trade_date
                  AND (m.removed_on IS NULL OR l.trade_date < m.removed_on))
), daily AS (
  SELECT factor, trade_date,
    covar_samp(value, fwd_return) / nullif(stddev_samp(value) * stddev_samp(fwd_return), 0) AS ic
  FROM kept GROUP BY factor, trade_date HAVING count(*) >= 5
)
SELECT n.factor, d.mean_ic, coalesce(d.n_dates, 0) AS n_dates
FROM (VALUES ('mom_diff'), ('mom_term'), ('avol'), ('vvol'), ('turnover'), ('ls_amount'), ('ls_change')) n(factor)
LEFT JOIN (SELECT factor, avg(ic) AS mean_ic, count(ic) AS n_dates FROM daily GROUP BY factor) d USING (factor)
