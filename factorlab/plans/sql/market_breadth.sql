--@uses clean_bars
WITH r AS (
  SELECT *, close / lag(close) OVER (PARTITION BY symbol ORDER BY trade_date) - 1 AS ret FROM clean_bars
)
SELECT trade_date, count(*) AS n_funds,
  count(*) FILTER (WHERE ret > 0) AS advancers,
  count(*) FILTER (WHERE ret < 0) AS decliners,
  count(*) FILTER (WHERE ret = 0) AS unchanged,
  sum(amount) AS total_amount
FROM r GROUP BY trade_date
