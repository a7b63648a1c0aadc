--@uses factor_long
WITH c AS (
  SELECT * FROM factor_long WHERE value IS NOT NULL AND fwd_return IS NOT NULL
), ranked AS (
  SELECT factor, trade_date,
    rank() OVER (PARTITION BY factor, trade_date ORDER BY value)
      + (count(*) OVER (PARTITION BY factor, trade_date, value) - 1) / 2.0 AS rv,
    rank() OVER (PARTITION BY factor, trade_date ORDER BY fwd_return)
      + (count(*) OVER (PARTITION BY factor, trade_date, fwd_return) - 1) / 2.0 AS rr
  FROM c
)
SELECT factor, trade_date,
  covar_samp(rv, rr) / nullif(stddev_samp(rv) * stddev_samp(rr), 0) AS ic,
  count(*) AS n_symbols
FROM ranked GROUP BY factor, trade_date HAVING count(*) >= 5
