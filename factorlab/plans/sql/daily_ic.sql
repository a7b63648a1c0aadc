--@uses daily_ic
SELECT * FROM daily_ic
