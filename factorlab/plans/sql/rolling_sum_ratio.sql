--@uses clean_bars
WITH r AS (SELECT *, (close - low) / nullif(high - close, 0) AS ratio FROM clean_bars)
SELECT symbol, trade_date,
  CASE WHEN count(*) OVER w = 20 AND count(ratio) OVER w >= 20 THEN sum(ratio) OVER w END AS total
FROM r
WINDOW w AS (PARTITION BY symbol ORDER BY trade_date ROWS BETWEEN 19 PRECEDING AND CURRENT ROW)
