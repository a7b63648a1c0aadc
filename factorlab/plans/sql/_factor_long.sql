--@uses factor_panel
SELECT symbol, trade_date, factor, value, fwd_return
FROM (SELECT * FROM factor_panel UNPIVOT INCLUDE NULLS (value FOR factor IN (mom_diff, mom_term, avol, vvol, turnover, ls_amount, ls_change)))
