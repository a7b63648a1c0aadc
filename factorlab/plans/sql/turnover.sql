--@uses factor_panel
SELECT symbol, trade_date, turnover FROM factor_panel
