--@uses clean_bars
SELECT symbol, trade_date, lead(close, 1) OVER (PARTITION BY symbol ORDER BY trade_date) / close - 1 AS fwd_return
FROM clean_bars
