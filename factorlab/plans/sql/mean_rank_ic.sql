--@uses daily_rank_ic
SELECT factor, avg(ic) AS mean_ic, count(ic) AS n_dates FROM daily_rank_ic GROUP BY factor
