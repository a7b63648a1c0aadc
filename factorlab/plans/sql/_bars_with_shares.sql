--@uses clean_bars shares_resolved
SELECT b.*, s.shares_outstanding
FROM clean_bars b
ASOF LEFT JOIN shares_resolved s ON b.symbol = s.symbol AND b.trade_date >= s.effective_date
