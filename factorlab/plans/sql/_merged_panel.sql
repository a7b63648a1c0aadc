--@uses factor_panel zscores
SELECT p.symbol, p.trade_date, p.mom_diff, p.mom_term, (a.z + v.z) / 2 AS vol, p.turnover, p.ls_amount, p.ls_change, p.fwd_return
FROM factor_panel p
JOIN zscores a ON a.symbol = p.symbol AND a.trade_date = p.trade_date AND a.factor = 'avol'
JOIN zscores v ON v.symbol = p.symbol AND v.trade_date = p.trade_date AND v.factor = 'vvol'
