--@uses factor_panel
SELECT symbol, trade_date, ls_amount FROM factor_panel
