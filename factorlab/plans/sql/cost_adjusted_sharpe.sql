--@uses legs ls_returns
WITH d AS (
  SELECT factor, trade_date, lag(trade_date) OVER (PARTITION BY factor ORDER BY trade_date) AS prev_date
  FROM (SELECT DISTINCT factor, trade_date FROM legs)
), t AS (
  SELECT d.factor, d.trade_date, count(*) FILTER (WHERE p.symbol IS NULL) / count(*) AS turnover
  FROM d
  JOIN legs l ON l.factor = d.factor AND l.trade_date = d.trade_date
  LEFT JOIN legs p ON p.factor = d.factor AND p.trade_date = d.prev_date AND p.symbol = l.symbol AND p.leg = l.leg
  GROUP BY d.factor, d.trade_date
), n AS (
  SELECT factor, ls_return, ls_return - 0.001 * turnover AS net_return FROM ls_returns JOIN t USING (factor, trade_date)
)
SELECT factor,
  avg(ls_return) / nullif(stddev_samp(ls_return), 0) * sqrt(252) AS gross_sharpe,
  avg(net_return) / nullif(stddev_samp(net_return), 0) * sqrt(252) AS net_sharpe,
  count(ls_return) AS n_dates
FROM n GROUP BY factor
