--@uses adjusted_bars
SELECT * FROM adjusted_bars
