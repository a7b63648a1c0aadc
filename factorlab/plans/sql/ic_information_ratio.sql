--@uses daily_ic
WITH s AS (
  SELECT factor, count(ic) AS n_dates, avg(ic) AS mean_ic, stddev_samp(ic) AS std_ic,
         avg(CASE WHEN ic > 0 THEN 1.0 ELSE 0.0 END) AS hit_rate
  FROM daily_ic WHERE ic IS NOT NULL GROUP BY factor
)
SELECT factor, n_dates, mean_ic, std_ic, mean_ic / nullif(std_ic, 0) AS ir,
       mean_ic / nullif(std_ic, 0) * sqrt(n_dates) AS t_stat, hit_rate
FROM s
