--@uses clean_bars
SELECT symbol, count(*) AS n_bars, min(trade_date) AS first_date, max(trade_date) AS last_date
FROM clean_bars
WHERE symbol NOT IN (SELECT trim(symbol) FROM funds)
GROUP BY symbol
