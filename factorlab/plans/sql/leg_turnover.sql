--@uses legs
WITH d AS (
  SELECT factor, trade_date, lag(trade_date) OVER (PARTITION BY factor ORDER BY trade_date) AS prev_date
  FROM (SELECT DISTINCT factor, trade_date FROM legs)
)
SELECT d.factor, d.trade_date,
  count(*) FILTER (WHERE p.symbol IS NULL) / count(*) AS turnover
FROM d
JOIN legs t ON t.factor = d.factor AND t.trade_date = d.trade_date
LEFT JOIN legs p ON p.factor = d.factor AND p.trade_date = d.prev_date AND p.symbol = t.symbol AND p.leg = t.leg
WHERE d.prev_date IS NOT NULL
GROUP BY d.factor, d.trade_date
