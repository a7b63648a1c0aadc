--@uses clean_bars
SELECT symbol, trade_date, close / lag(close, 20) OVER (PARTITION BY symbol ORDER BY trade_date) - 1 AS momentum
FROM clean_bars
