--@uses clean_bars
SELECT b.symbol, b.trade_date,
  (SELECT lower(regexp_replace(i.industry, '^[\s　]+|[\s　]+$', '', 'g'))
   FROM industry_map i
   WHERE i.symbol = b.symbol AND i.valid_from <= b.trade_date AND (i.valid_to IS NULL OR b.trade_date < i.valid_to)
   ORDER BY i.valid_from DESC, 1 LIMIT 1) AS industry
FROM clean_bars b
