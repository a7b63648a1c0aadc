--@uses bars_with_shares
SELECT symbol, trade_date, volume / nullif(shares_outstanding, 0) AS rate FROM bars_with_shares
