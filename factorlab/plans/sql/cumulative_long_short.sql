--@uses cumulative
SELECT factor, trade_date, wealth, drawdown FROM cumulative
