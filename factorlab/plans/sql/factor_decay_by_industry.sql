--@uses factor_panel clean_bars bar_industry
WITH fwd AS (
  SELECT symbol, trade_date, h,
    CASE h WHEN 1 THEN lead(close, 1) OVER w WHEN 2 THEN lead(close, 2) OVER w WHEN 5 THEN lead(close, 5) OVER w
           WHEN 10 THEN lead(close, 10) OVER w WHEN 20 THEN lead(close, 20) OVER w END / close - 1 AS ret
  FROM clean_bars CROSS JOIN (VALUES (1), (2), (5), (10), (20)) hs(h)
  WINDOW w AS (PARTITION BY symbol, h ORDER BY trade_date)
), long AS (
  SELECT u.factor, i.industry, u.trade_date, f.h, u.value, f.ret
  FROM (UNPIVOT factor_panel ON mom_diff, mom_term, avol, vvol, turnover, ls_amount, ls_change
        INTO NAME factor VALUE value) u
  JOIN fwd f ON u.symbol = f.symbol AND u.trade_date = f.trade_date
  JOIN bar_industry i ON u.symbol = i.symbol AND u.trade_date = i.trade_date
  WHERE f.ret IS NOT NULL AND i.industry IS NOT NULL
), daily AS (
  SELECT factor, industry, h, trade_date,
    covar_samp(value, ret) / nullif(stddev_samp(value) * stddev_samp(ret), 0) AS ic
  FROM long GROUP BY factor, industry, h, trade_date HAVING count(*) >= 5
)
SELECT factor, industry, CAST(h AS INTEGER) AS horizon, avg(ic) AS mean_ic, count(ic) AS n_dates FROM daily GROUP BY factor, industry, h
