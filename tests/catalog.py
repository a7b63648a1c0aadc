"""Jobs under test, with the key columns that identify a result row."""

SB = ["symbol", "trade_date"]
FD = ["factor", "trade_date"]
F = ["factor"]
AB = ["factor_a", "factor_b"]
