--@uses bar_industry
SELECT symbol, trade_date, industry FROM bar_industry
