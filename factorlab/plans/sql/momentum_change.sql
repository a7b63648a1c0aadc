--@uses clean_bars
WITH m AS (
  SELECT symbol, trade_date, close / lag(close, 20) OVER (PARTITION BY symbol ORDER BY trade_date) - 1 AS m FROM clean_bars
)
SELECT symbol, trade_date, m - lag(m, 1) OVER (PARTITION BY symbol ORDER BY trade_date) AS change FROM m
