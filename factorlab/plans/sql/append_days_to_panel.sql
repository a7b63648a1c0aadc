--@uses factor_panel
SELECT symbol, trade_date, mom_diff, mom_term, avol, vvol, turnover, ls_amount, ls_change, fwd_return
FROM factor_panel
