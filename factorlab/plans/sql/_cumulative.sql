--@uses ls_returns
WITH w AS (
  SELECT factor, trade_date, ls_return,
    product(1 + ls_return) OVER (PARTITION BY factor ORDER BY trade_date ROWS UNBOUNDED PRECEDING) AS wealth
  FROM ls_returns WHERE ls_return IS NOT NULL
)
SELECT factor, trade_date, ls_return, wealth,
  wealth / greatest(1.0, max(wealth) OVER (PARTITION BY factor ORDER BY trade_date ROWS UNBOUNDED PRECEDING)) - 1 AS drawdown
FROM w
