--@uses clean_bars
WITH marked AS (
  SELECT *, CASE WHEN lag(close) OVER w = close THEN 0 ELSE 1 END AS new_run
  FROM clean_bars WINDOW w AS (PARTITION BY symbol ORDER BY trade_date)
), runs AS (
  SELECT *, sum(new_run) OVER (PARTITION BY symbol ORDER BY trade_date ROWS UNBOUNDED PRECEDING) AS run_id FROM marked
)
SELECT symbol, min(trade_date) AS start_date, max(trade_date) AS end_date, count(*) AS n_bars,
       count(*) FILTER (WHERE volume = 0) AS zero_volume_bars
FROM runs GROUP BY symbol, run_id HAVING count(*) >= 3
