--@uses clean_bars
SELECT symbol, trade_date, (close - low) / nullif(high - close, 0) AS ratio FROM clean_bars
