--@uses clean_bars
-- Direct weighted sum over the newest 600 bars; older weights are below 1e-25 and ignored.
WITH l AS (
  SELECT symbol, trade_date, close,
    list_reverse(list(close) OVER (PARTITION BY symbol ORDER BY trade_date ROWS BETWEEN 599 PRECEDING AND CURRENT ROW)) AS lx
  FROM clean_bars
)
SELECT symbol, trade_date,
  CASE WHEN close IS NOT NULL THEN
    list_sum(list_transform(lx, lambda v, i: coalesce(v * pow(1.0 - 2.0 / 21.0, i - 1), 0.0)))
    / list_sum(list_transform(lx, lambda v, i: CASE WHEN v IS NULL THEN 0.0 ELSE pow(1.0 - 2.0 / 21.0, i - 1) END))
  END AS ewma
FROM l
