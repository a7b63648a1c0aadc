--@uses panel_industry
SELECT industry, trade_date, count(*) AS n_funds, avg(mom_diff) AS mom_diff, avg(mom_term) AS mom_term,
  avg(avol) AS avol, avg(vvol) AS vvol, avg(turnover) AS turnover, avg(ls_amount) AS ls_amount, avg(ls_change) AS ls_change
FROM panel_industry WHERE industry IS NOT NULL GROUP BY industry, trade_date
