--@uses clean_bars
WITH a AS (
  SELECT * FROM fund_actions
  QUALIFY row_number() OVER (PARTITION BY symbol, ex_date, kind ORDER BY announced_at DESC, action_id DESC) = 1
), f AS (
  SELECT a.symbol, a.ex_date,
    CASE WHEN a.kind = 'split' AND a.unit_ratio > 0 AND isfinite(a.unit_ratio) THEN 1 / a.unit_ratio
         WHEN a.kind = 'distribution' AND a.cash_per_unit > 0 AND a.cash_per_unit < p.close THEN 1 - a.cash_per_unit / p.close END AS factor,
    CASE WHEN a.kind = 'split' THEN a.unit_ratio ELSE 1 END AS units
  FROM a ASOF LEFT JOIN clean_bars p ON a.symbol = p.symbol AND a.ex_date > p.trade_date
), l AS (
  SELECT symbol, max(trade_date) AS last_date FROM clean_bars GROUP BY symbol
), g AS (
  SELECT b.symbol, b.trade_date, coalesce(product(f.factor), 1) AS adj_factor, coalesce(product(f.units), 1) AS units
  FROM clean_bars b JOIN l ON b.symbol = l.symbol
  LEFT JOIN f ON f.symbol = b.symbol AND f.factor IS NOT NULL AND f.ex_date > b.trade_date AND f.ex_date <= l.last_date
  GROUP BY b.symbol, b.trade_date
)
SELECT symbol, trade_date, open * adj_factor AS open, high * adj_factor AS high, low * adj_factor AS low,
  close * adj_factor AS close, volume * units AS volume, amount, adj_factor
FROM clean_bars JOIN g USING (symbol, trade_date)
