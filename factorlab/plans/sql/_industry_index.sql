--@uses adjusted_bars bar_industry
WITH m AS (
  SELECT *, lag(close) OVER (PARTITION BY symbol ORDER BY trade_date) AS p FROM adjusted_bars
), d AS (
  SELECT industry, trade_date, count(*) AS n_funds, avg(open / p) AS o, avg(high / p) AS h, avg(low / p) AS l, avg(close / p) AS c,
    sum(volume) AS volume, sum(amount) AS amount
  FROM m JOIN bar_industry USING (symbol, trade_date)
  WHERE p IS NOT NULL AND industry IS NOT NULL GROUP BY industry, trade_date
), e AS (
  SELECT *, 1000 * exp(sum(ln(c)) OVER (PARTITION BY industry ORDER BY trade_date)) AS close FROM d
)
SELECT industry, trade_date, n_funds, close / c * o AS open, close / c * h AS high, close / c * l AS low, close, volume, amount FROM e
