--@uses clean_bars
SELECT symbol, trade_date, open, high, low, close, volume, amount
FROM clean_bars b
WHERE EXISTS (SELECT 1 FROM universe_members m
              WHERE m.symbol = b.symbol AND m.list_name = 'sector_core' AND m.added_on <= b.trade_date
                AND (m.removed_on IS NULL OR b.trade_date < m.removed_on))
