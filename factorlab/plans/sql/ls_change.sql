--@uses factor_panel
SELECT symbol, trade_date, ls_change FROM factor_panel
