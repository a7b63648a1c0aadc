--@uses clean_bars
SELECT b.symbol, b.trade_date,
  CASE WHEN b.trade_date < f.list_date THEN 'before_listing' ELSE 'after_delisting' END AS problem
FROM clean_bars b JOIN funds f ON b.symbol = f.symbol
WHERE b.trade_date < f.list_date OR (f.delist_date IS NOT NULL AND b.trade_date >= f.delist_date)
