--@uses industry_means
SELECT * FROM industry_means
