--@uses clean_bars industry_index industry_means
WITH d AS (
  SELECT trade_date, lead(trade_date) OVER (ORDER BY trade_date) AS next_date
  FROM (SELECT max(trade_date) AS trade_date FROM clean_bars GROUP BY date_trunc('month', trade_date))
), l AS (
  SELECT industry, trade_date, factor, value FROM industry_means JOIN d USING (trade_date),
  LATERAL (VALUES ('mom_diff', mom_diff), ('mom_term', mom_term), ('avol', avol), ('vvol', vvol),
    ('turnover', turnover), ('ls_amount', ls_amount), ('ls_change', ls_change)) AS x(factor, value)
), s AS (
  SELECT *, (value - avg(value) OVER w) / nullif(stddev_samp(value) OVER w, 0) AS z FROM l WINDOW w AS (PARTITION BY factor, trade_date)
), z AS (
  SELECT industry, trade_date, CASE WHEN factor IN ('avol', 'vvol') THEN 'vol' ELSE factor END AS name,
    CASE WHEN count(z) = count(*) THEN avg(z) END AS z
  FROM s GROUP BY industry, trade_date, name
), r AS (
  SELECT a.industry, a.trade_date, b.close / a.close - 1 AS next_return
  FROM industry_index a JOIN d USING (trade_date) LEFT JOIN industry_index b ON b.industry = a.industry AND b.trade_date = d.next_date
), t AS (
  SELECT z.*, r.next_return FROM z LEFT JOIN r USING (industry, trade_date)
), i AS (
  SELECT name, trade_date, covar_samp(z, next_return) / nullif(stddev_samp(z) * stddev_samp(next_return), 0) AS ic
  FROM t WHERE z IS NOT NULL AND next_return IS NOT NULL GROUP BY name, trade_date HAVING count(*) >= 5
), g AS (
  SELECT t.industry, t.trade_date, t.next_return, t.z * (SELECT avg(i.ic) FROM i WHERE i.name = t.name AND i.trade_date < t.trade_date) AS term FROM t
), c AS (
  SELECT trade_date, industry, sum(term) AS score, any_value(next_return) AS next_return
  FROM g GROUP BY trade_date, industry HAVING count(term) = 6
)
SELECT trade_date, industry, score,
  CASE WHEN row_number() OVER o > count(*) OVER p - count(*) OVER p // 5 THEN 1 WHEN row_number() OVER o <= count(*) OVER p // 5 THEN -1 ELSE 0 END AS leg,
  next_return
FROM c WINDOW o AS (PARTITION BY trade_date ORDER BY score, industry), p AS (PARTITION BY trade_date)
