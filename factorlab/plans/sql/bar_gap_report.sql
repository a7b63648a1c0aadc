--@uses clean_bars
WITH life AS (
  SELECT symbol, min(trade_date) AS first_date, max(trade_date) AS last_date FROM clean_bars GROUP BY symbol
)
SELECT l.symbol, c.cal_date AS trade_date
FROM life l JOIN trade_calendar c ON c.is_open AND c.cal_date BETWEEN l.first_date AND l.last_date
WHERE NOT EXISTS (SELECT 1 FROM clean_bars b WHERE b.symbol = l.symbol AND b.trade_date = c.cal_date)
