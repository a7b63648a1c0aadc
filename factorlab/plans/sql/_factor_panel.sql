--@uses bars_with_shares
WITH s1 AS (
  SELECT symbol, trade_date, close, high, low, volume, amount, shares_outstanding,
    close / lag(close, 20) OVER w - 1 AS m20,
    (close / lag(close, 40) OVER w - 1) - (close / lag(close, 10) OVER w - 1) AS mom_term,
    CASE WHEN count(*) OVER w10 = 10 AND count(amount) OVER w10 = 10 THEN stddev_samp(amount) OVER w10 END AS avol,
    CASE WHEN count(*) OVER w10 = 10 AND count(volume) OVER w10 = 10 THEN stddev_samp(volume) OVER w10 END AS vvol,
    (close - low) / nullif(high - close, 0) AS ratio,
    CASE WHEN high = low THEN 0.0 ELSE ((close - low) - (high - close)) / (high - low) * volume END AS p,
    volume / nullif(shares_outstanding, 0) AS rate,
    lead(close, 1) OVER w / close - 1 AS fwd_return
  FROM bars_with_shares
  WINDOW w AS (PARTITION BY symbol ORDER BY trade_date),
         w10 AS (PARTITION BY symbol ORDER BY trade_date ROWS BETWEEN 9 PRECEDING AND CURRENT ROW)
), s2 AS (
  SELECT *,
    m20 - lag(m20, 1) OVER w AS c,
    CASE WHEN count(*) OVER w20 = 20 AND count(ratio) OVER w20 >= 10 THEN coalesce(sum(ratio) OVER w20, 0) END AS ls_amount,
    CASE WHEN count(*) OVER w20 = 20 AND count(rate) OVER w20 = 20 THEN avg(rate) OVER w20 END AS turnover
  FROM s1
  WINDOW w AS (PARTITION BY symbol ORDER BY trade_date),
         w20 AS (PARTITION BY symbol ORDER BY trade_date ROWS BETWEEN 19 PRECEDING AND CURRENT ROW)
), s3 AS (
  -- Direct weighted sums over the newest rows; older weights are below 1e-25 and ignored.
  SELECT *,
    list_reverse(list(c) OVER (PARTITION BY symbol ORDER BY trade_date ROWS BETWEEN 599 PRECEDING AND CURRENT ROW)) AS lc,
    list_reverse(list(p) OVER (PARTITION BY symbol ORDER BY trade_date ROWS BETWEEN 1199 PRECEDING AND CURRENT ROW)) AS lp
  FROM s2
)
SELECT symbol, trade_date,
  CASE WHEN c IS NOT NULL THEN
    list_sum(list_transform(lc, lambda v, i: coalesce(v * pow(1.0 - 2.0 / 21.0, i - 1), 0.0)))
    / list_sum(list_transform(lc, lambda v, i: CASE WHEN v IS NULL THEN 0.0 ELSE pow(1.0 - 2.0 / 21.0, i - 1) END))
  END AS mom_diff,
  mom_term, avol, vvol, turnover, ls_amount,
  list_sum(list_transform(lp, lambda v, i: coalesce(v * pow(1.0 - 2.0 / 41.0, i - 1), 0.0)))
    / list_sum(list_transform(lp, lambda v, i: CASE WHEN v IS NULL THEN 0.0 ELSE pow(1.0 - 2.0 / 41.0, i - 1) END))
  - list_sum(list_transform(lp[1:300], lambda v, i: coalesce(v * pow(1.0 - 2.0 / 11.0, i - 1), 0.0)))
    / list_sum(list_transform(lp[1:300], lambda v, i: CASE WHEN v IS NULL THEN 0.0 ELSE pow(1.0 - 2.0 / 11.0, i - 1) END))
  AS ls_change,
  fwd_return
FROM s3
