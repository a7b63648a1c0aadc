--@uses merged_panel
SELECT symbol, trade_date, factor, value, fwd_return
FROM (SELECT * FROM merged_panel UNPIVOT INCLUDE NULLS (value FOR factor IN (mom_diff, mom_term, vol, turnover, ls_amount, ls_change)))
