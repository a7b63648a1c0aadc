--@uses zscores
SELECT symbol, trade_date, factor, z FROM zscores
