--@uses industry_index
SELECT * FROM industry_index
