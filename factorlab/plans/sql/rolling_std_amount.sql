--@uses clean_bars
SELECT symbol, trade_date,
  CASE WHEN count(*) OVER w = 10 AND count(amount) OVER w = 10 THEN stddev_samp(amount) OVER w END AS std
FROM clean_bars
WINDOW w AS (PARTITION BY symbol ORDER BY trade_date ROWS BETWEEN 9 PRECEDING AND CURRENT ROW)
