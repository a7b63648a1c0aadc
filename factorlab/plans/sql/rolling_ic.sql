--@uses daily_ic
SELECT factor, trade_date,
  CASE WHEN count(*) OVER w = 252 THEN avg(ic) OVER w END AS rolling_ic
FROM daily_ic WHERE ic IS NOT NULL
WINDOW w AS (PARTITION BY factor ORDER BY trade_date ROWS BETWEEN 251 PRECEDING AND CURRENT ROW)
