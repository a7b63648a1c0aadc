--@uses clean_bars bar_industry
WITH y AS (
  SELECT symbol, year(trade_date) AS y, amount, first_value(industry) OVER (PARTITION BY symbol, year(trade_date) ORDER BY trade_date DESC) AS industry
  FROM clean_bars JOIN bar_industry USING (symbol, trade_date)
), t AS (
  SELECT industry, y, symbol, sum(amount) AS amount FROM y WHERE industry IS NOT NULL GROUP BY industry, y, symbol
)
SELECT industry, make_date(y + 1, 1, 1) AS added_on, make_date(y + 2, 1, 1) AS removed_on, symbol, amount
FROM t QUALIFY row_number() OVER (PARTITION BY industry, y ORDER BY amount DESC, symbol) = 1
