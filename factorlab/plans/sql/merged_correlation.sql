--@uses merged_corr
SELECT * FROM merged_corr
