--@uses pooled_corr
SELECT * FROM pooled_corr
