--@uses factor_panel clean_bars
SELECT symbol, trade_date, mom_diff, mom_term, avol, vvol, turnover, ls_amount, ls_change
FROM factor_panel WHERE trade_date = (SELECT max(trade_date) FROM clean_bars)
