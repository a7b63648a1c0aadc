--@uses factor_panel
SELECT symbol, trade_date, mom_diff FROM factor_panel
