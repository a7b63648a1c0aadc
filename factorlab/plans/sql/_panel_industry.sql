--@uses factor_panel bar_industry
SELECT p.*, i.industry FROM factor_panel p JOIN bar_industry i USING (symbol, trade_date)
