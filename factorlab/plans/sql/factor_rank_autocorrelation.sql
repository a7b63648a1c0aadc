--@uses factor_long
WITH od AS (
  SELECT cal_date, lag(cal_date) OVER (ORDER BY cal_date) AS prev_open FROM trade_calendar WHERE is_open
), pairs AS (
  SELECT t.factor, t.trade_date, t.symbol, t.value AS v, p.value AS vp
  FROM factor_long t
  JOIN od ON od.cal_date = t.trade_date
  JOIN factor_long p ON p.symbol = t.symbol AND p.factor = t.factor AND p.trade_date = od.prev_open
  WHERE t.value IS NOT NULL AND p.value IS NOT NULL
), ranked AS (
  SELECT factor, trade_date,
    rank() OVER (PARTITION BY factor, trade_date ORDER BY v) + (count(*) OVER (PARTITION BY factor, trade_date, v) - 1) / 2.0 AS r,
    rank() OVER (PARTITION BY factor, trade_date ORDER BY vp) + (count(*) OVER (PARTITION BY factor, trade_date, vp) - 1) / 2.0 AS rp
  FROM pairs
)
SELECT factor, trade_date,
  covar_samp(r, rp) / nullif(stddev_samp(r) * stddev_samp(rp), 0) AS autocorr,
  count(*) AS n_symbols
FROM ranked GROUP BY factor, trade_date HAVING count(*) >= 5
