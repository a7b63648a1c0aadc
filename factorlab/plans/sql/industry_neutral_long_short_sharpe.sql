--@uses merged_panel bar_industry
WITH p AS (
  SELECT m.*, i.industry
  FROM merged_panel m JOIN bar_industry i USING (symbol, trade_date)
  WHERE i.industry IS NOT NULL
), d AS (
  SELECT symbol, trade_date, fwd_return,
    mom_diff - avg(mom_diff) OVER g AS mom_diff, mom_term - avg(mom_term) OVER g AS mom_term,
    vol - avg(vol) OVER g AS vol, turnover - avg(turnover) OVER g AS turnover,
    ls_amount - avg(ls_amount) OVER g AS ls_amount, ls_change - avg(ls_change) OVER g AS ls_change
  FROM p
  WINDOW g AS (PARTITION BY trade_date, industry)
), l AS (
  SELECT symbol, trade_date, factor, value, fwd_return
  FROM (SELECT * FROM d UNPIVOT INCLUDE NULLS (value FOR factor IN (mom_diff, mom_term, vol, turnover, ls_amount, ls_change)))
), r AS (
  SELECT *, row_number() OVER (PARTITION BY factor, trade_date ORDER BY value, symbol) AS i,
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
