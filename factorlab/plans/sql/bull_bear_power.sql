--@uses clean_bars
SELECT symbol, trade_date, close - low AS bull, high - close AS bear FROM clean_bars
