--@uses merged_panel bar_industry
WITH ip AS (
  SELECT i.industry, p.trade_date,
    avg(p.mom_diff) AS mom_diff, avg(p.mom_term) AS mom_term, avg(p.vol) AS vol, avg(p.turnover) AS turnover,
    avg(p.ls_amount) AS ls_amount, avg(p.ls_change) AS ls_change, avg(p.fwd_return) AS fwd_return
  FROM merged_panel p JOIN bar_industry i USING (symbol, trade_date)
  WHERE i.industry IS NOT NULL
  GROUP BY i.industry, p.trade_date
), l AS (
  SELECT industry, trade_date, factor, value, fwd_return
  FROM (SELECT * FROM ip UNPIVOT INCLUDE NULLS (value FOR factor IN (mom_diff, mom_term, vol, turnover, ls_amount, ls_change)))
), r AS (
  SELECT *, row_number() OVER (PARTITION BY factor, trade_date ORDER BY value, industry) AS i,
            count(*) OVER (PARTITION BY factor, trade_date) AS n
  FROM l WHERE value IS NOT NULL
), legs AS (
  SELECT factor, trade_date, CASE WHEN i <= floor(n / 5) THEN -1 ELSE 1 END AS leg, fwd_return
  FROM r WHERE i <= floor(n / 5) OR i > n - floor(n / 5)
), rets AS (
  SELECT factor, trade_date,
    avg(fwd_return) FILTER (WHERE leg = 1) - avg(fwd_return) FILTER (WHERE leg = -1) AS ls_return
  FROM legs GROUP BY factor, trade_date
)
SELECT n.factor, s.sharpe, coalesce(s.n_dates, 0) AS n_dates
FROM (VALUES ('mom_diff'), ('mom_term'), ('vol'), ('turnover'), ('ls_amount'), ('ls_change')) n(factor)
LEFT JOIN (SELECT factor, avg(ls_return) / nullif(stddev_samp(ls_return), 0) * sqrt(252) AS sharpe,
                  count(ls_return) AS n_dates
           FROM rets GROUP BY factor) s USING (factor)
