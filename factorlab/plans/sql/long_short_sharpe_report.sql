--@uses ls_returns
SELECT n.factor, s.sharpe, coalesce(s.n_dates, 0) AS n_dates
FROM (VALUES ('mom_diff'), ('mom_term'), ('vol'), ('turnover'), ('ls_amount'), ('ls_change')) n(factor)
LEFT JOIN (SELECT factor, avg(ls_return) / nullif(stddev_samp(ls_return), 0) * sqrt(252) AS sharpe,
                  count(ls_return) AS n_dates
           FROM ls_returns GROUP BY factor) s USING (factor)
