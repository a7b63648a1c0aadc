--@uses daily_rank_ic
SELECT * FROM daily_rank_ic
