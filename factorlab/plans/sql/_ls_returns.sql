--@uses legs
SELECT factor, trade_date,
  avg(fwd_return) FILTER (WHERE leg = 1) - avg(fwd_return) FILTER (WHERE leg = -1) AS ls_return
FROM legs GROUP BY factor, trade_date
