--@uses merged_long
WITH r AS (
  SELECT *, row_number() OVER (PARTITION BY factor, trade_date ORDER BY value, symbol) AS i,
            count(*) OVER (PARTITION BY factor, trade_date) AS n
  FROM merged_long WHERE value IS NOT NULL
), daily AS (
  SELECT factor, trade_date, CAST(floor((i - 1) * 5 / n) + 1 AS INTEGER) AS bucket, avg(fwd_return) AS m
  FROM r WHERE n >= 5 GROUP BY ALL
)
SELECT factor, bucket, avg(m) AS mean_return, count(m) AS n_dates
FROM daily WHERE m IS NOT NULL GROUP BY factor, bucket
