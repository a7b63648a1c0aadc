--@uses clean_bars
WITH specs AS (
  SELECT 'momentum' AS family, w FROM range(5, 61, 5) t(w)
  UNION ALL SELECT 'avol', w FROM (VALUES (5), (10), (15), (20), (30), (40), (60)) t(w)
  UNION ALL SELECT 'vvol', w FROM (VALUES (5), (10), (15), (20), (30), (40), (60)) t(w)
), numbered AS (
  SELECT symbol, trade_date, close, volume, amount,
    row_number() OVER (PARTITION BY symbol ORDER BY trade_date) AS i,
    lead(close) OVER (PARTITION BY symbol ORDER BY trade_date) / close - 1 AS fwd_return
  FROM clean_bars
), signal AS (
  SELECT s.family, s.w, b.trade_date, b.fwd_return,
    CASE s.family
      WHEN 'momentum' THEN b.close / (SELECT p.close FROM numbered p WHERE p.symbol = b.symbol AND p.i = b.i - s.w) - 1
      WHEN 'avol' THEN CASE WHEN b.i >= s.w THEN (SELECT stddev_samp(p.amount) FROM numbered p WHERE p.symbol = b.symbol AND p.i BETWEEN b.i - s.w + 1 AND b.i) END
      ELSE CASE WHEN b.i >= s.w THEN (SELECT stddev_samp(p.volume) FROM numbered p WHERE p.symbol = b.symbol AND p.i BETWEEN b.i - s.w + 1 AND b.i) END
    END AS value
  FROM numbered b CROSS JOIN specs s
), daily AS (
  SELECT family, w, trade_date,
    covar_samp(value, fwd_return) / nullif(stddev_samp(value) * stddev_samp(fwd_return), 0) AS ic
  FROM signal WHERE value IS NOT NULL AND fwd_return IS NOT NULL
  GROUP BY family, w, trade_date HAVING count(*) >= 5
)
SELECT family, CAST(w AS INTEGER) AS window, avg(ic) AS mean_ic, count(ic) AS n_dates FROM daily GROUP BY family, w
