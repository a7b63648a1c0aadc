--@uses bars_with_shares
SELECT symbol, trade_date, shares_outstanding FROM bars_with_shares
