--@uses factor_panel
SELECT symbol, trade_date, mom_term FROM factor_panel
