--@uses factor_panel
SELECT symbol, trade_date, vvol FROM factor_panel
