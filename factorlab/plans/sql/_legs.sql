--@uses merged_long
WITH r AS (
  SELECT *, row_number() OVER (PARTITION BY factor, trade_date ORDER BY value, symbol) AS i,
            count(*) OVER (PARTITION BY factor, trade_date) AS n
  FROM merged_long WHERE value IS NOT NULL
)
SELECT factor, trade_date, symbol,
  CAST(CASE WHEN i <= floor(n / 5) THEN -1 ELSE 1 END AS INTEGER) AS leg, fwd_return
FROM r
WHERE i <= floor(n / 5) OR i > n - floor(n / 5)
