--@uses pooled_corr
SELECT factor_a, factor_b, corr FROM pooled_corr WHERE factor_a < factor_b AND corr >= 0.9
