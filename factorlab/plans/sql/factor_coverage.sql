--@uses factor_panel
SELECT factor, year(trade_date) AS year, count(*) AS n_bars, count(value) AS n_valued,
       count(DISTINCT CASE WHEN value IS NOT NULL THEN symbol END) AS n_symbols,
       count(value) / count(*) AS share
FROM (SELECT * FROM factor_panel UNPIVOT INCLUDE NULLS (value FOR factor IN (mom_diff, mom_term, avol, vvol, turnover, ls_amount, ls_change)))
GROUP BY factor, year(trade_date)
