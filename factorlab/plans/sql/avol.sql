--@uses factor_panel
SELECT symbol, trade_date, avol FROM factor_panel
